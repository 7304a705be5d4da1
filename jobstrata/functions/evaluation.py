"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column | str) -> Column:
    """Wrap a `withColumn` expression so that downstream filters read its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, once per reference. Spark does
    not push the filter through a generator, and this generator yields exactly one row per input row.
    """
    return F.explode(F.array(value))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in branches or per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
