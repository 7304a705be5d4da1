"""Set operations on arrays of distinct values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity (intersection size over union size), or 0 if both sets are empty."""
    return F.size(F.array_intersect(left, right)) / F.greatest(
        F.size(F.array_union(left, right)), F.lit(1)
    )
