"""Deterministic hash-based random numbers per row, reproducible across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform random value in the open interval (0, 1). Different salts give independent values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), *key_cols), 12)
    return (bits + 0.5) / float(2**52)
