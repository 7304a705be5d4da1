"""Utilities for running NumPy kernels over Spark partitions in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobstrata.llm.arrays import differs_from_previous, slices_by_weight
from jobstrata.shipping import ship_package

SLICE_BYTES = 2**20
_ROW_BYTES = 64

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def with_kernel_columns(
    df: DataFrame, kernel: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the output fields of a `kernel_column` kernel as columns, replacing any with the same name."""
    result = kernel_column(df.sparkSession, kernel, schema, *inputs)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def kernel_column(
    spark: SparkSession,
    kernel: Callable[..., Columns],
    schema: str,
    *inputs: Column | str
) -> Column:
    """Compute a struct column matching `schema` with an Arrow UDF, without a shuffle. Only `inputs` leave the JVM.

    `kernel` receives one Arrow array per input and returns one array per field. The first input must be a string
    or array column, and each call receives about `SLICE_BYTES` of it.
    """
    ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*arrays):
        results = (
            kernel(*(array[chunk] for array in arrays))
            for chunk in _iter_slices(arrays[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    return F.arrow_udf(process_batch, spark_schema)(*inputs)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each partition's record batches. It may yield any number of rows, in columnar form."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        ),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `SLICE_BYTES` of `column`. Individual values are never split."""
    return (batch[chunk] for batch in batches for chunk in _iter_slices(batch[column]))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches into tables so that consecutive rows with the same numeric `key` stay in one table."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = np.flatnonzero(differs_from_previous(batch[key].to_numpy()))[
            -1
        ]
        if last_run_start:
            yield pa.Table.from_batches([*buffered, batch[:last_run_start]])
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield size-bounded slices, then release unused Arrow memory, which a reused worker would hold indefinitely."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    yield from slices_by_weight(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES,
        SLICE_BYTES,
    )
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
