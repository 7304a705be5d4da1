"""Exact whole-table aggregates that collect a bounded amount of data to the driver."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.batches import Columns, map_batches, slice_batches

STRIPE_COUNTERS = 2**12
SORTED_AT_ONCE = 50_000
_STRIPE_SCHEMA = "stripe int, counters binary"
_RANK_ERROR = 0.001


def sum_counters(
    df: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int
) -> np.ndarray:
    """Return `size` counters accumulated by calling `count` on every batch slice of a DataFrame with a `text` column.

    Each task fills its own array and emits it in stripes, packed into the narrowest integer type that fits. The
    stripes are summed in a streaming pass, so per-task memory does not grow with the number of tasks.
    """
    shape = (-(-size // STRIPE_COUNTERS), STRIPE_COUNTERS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(shape, np.int64)
        for batch in slice_batches(batches):
            count(batch, counters.ravel()[:size])
        nonzero_stripes = np.flatnonzero(counters.any(axis=1))
        yield [
            nonzero_stripes,
            [_pack_counters(counters[stripe]) for stripe in nonzero_stripes],
        ]

    partials_df = (
        map_batches(df, count_partition, _STRIPE_SCHEMA)
        .repartition("stripe")
        .sortWithinPartitions("stripe")
    )
    totals = np.zeros(shape, np.int64)
    for stripe, packed in map_batches(
        partials_df, _sum_stripes, _STRIPE_SCHEMA
    ).collect():
        totals[stripe] = _unpack_counters(packed)
    return totals.ravel()[:size]


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact `k`-th largest value (1-based) of a materialized, non-null column without a global sort.

    Approximate quantiles bracket the value, and exact counts determine which range contains it. Each pass keeps
    less than 1% of the rows.
    """
    value, count = F.col(column), df.count()
    while count > SORTED_AT_ONCE:
        probabilities = np.clip(
            [1 - k / count - 3 * _RANK_ERROR, 1 - k / count + 3 * _RANK_ERROR], 0, 1
        ).tolist()
        low, high = df.approxQuantile(column, probabilities, _RANK_ERROR)
        predicates = (value > high, value >= high, value > low, value >= low)
        num_gt_high, num_ge_high, num_gt_low, num_ge_low = df.agg(
            *map(F.count_if, predicates)
        ).first()
        if num_gt_high < k <= num_ge_high:
            return high
        if num_gt_low < k <= num_ge_low:
            return low
        if k <= num_gt_high:
            df, count = df.filter(value > high), num_gt_high
        elif k <= num_gt_low:
            df = df.filter((value > low) & (value < high))
            count = num_gt_low - num_ge_high
            k = k - num_ge_high
        else:
            df = df.filter(value < low)
            count = count - num_ge_low
            k = k - num_ge_low
    return float(np.sort(df.select(column).toArrow()[column].to_numpy())[-k])


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["stripe"].to_pylist(), batch["counters"])
    )
    for stripe, partials in groupby(rows, itemgetter(0)):
        yield [
            [stripe],
            [
                _pack_counters(
                    sum(_unpack_counters(packed.as_buffer()) for _, packed in partials)
                )
            ],
        ]


def _pack_counters(counters: np.ndarray) -> bytes:
    return counters.astype(np.min_scalar_type(counters.max())).tobytes()


def _unpack_counters(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // STRIPE_COUNTERS}").astype(np.int64)
