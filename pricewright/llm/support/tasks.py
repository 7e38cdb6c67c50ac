"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.llm.support.arrays import chunks
from pricewright.llm.support.columns import with_struct_fields
from pricewright.support.shipping import ship_package

# Vectorized code uses about 30x the text size in memory. A document over this limit gets its own chunk and is not split.
CHUNK_BYTES = 2 * 1024 * 1024

_ROW_BATCH_SIZE = 256

# Equal-length Arrow arrays, NumPy arrays or lists, one per output column.
type Columns = Sequence[Sequence]


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text_col: Column,
    *others: Column,
) -> DataFrame:
    """Add the columns that ``func`` computes from chunks of the input columns. Only those inputs are sent to Python."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_batch(inputs: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(*chunk), arrow_schema)
            for chunk in text_chunks(*inputs.flatten())
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    inputs = F.struct(
        *[column.alias(f"input_{i}") for i, column in enumerate((text_col, *others))]
    )
    return with_struct_fields(df, F.arrow_udf(process_batch, spark_schema)(inputs))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns instead of record batches."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema)
            for columns in func(batches)
            if len(columns[0])
        )
        # The worker is reused across tasks, and NumPy cannot use freed memory that Arrow's pool retains.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns. The caller must limit the size of each group."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return (
        repartition_for_compute(df, key)
        .groupBy(key)
        .applyInArrow(process_group, spark_schema)
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows with an explicit partition count to prevent AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_chunks(texts: pa.Array, *others: pa.Array) -> Iterator[list[pa.Array]]:
    """Split the texts and their accompanying columns into chunks of rows, bounded by text size.

    Chunks are copied because some Arrow kernels, such as ``if_else`` with a scalar, misread sliced string arrays.
    """
    for row_slice in chunks(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield [pa.concat_arrays([column[row_slice]]) for column in (texts, *others)]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as Python tuples, for inherently sequential processing."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                ),
                strict=True,
            )


def rows_to_columns(rows: Iterable[Sequence]) -> Iterator[Columns]:
    """Transpose rows into columnar batches bounded by row count and text size. Inverse of ``iter_rows``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if len(buffer) == _ROW_BATCH_SIZE or buffer_size >= CHUNK_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffer_size = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    """Ship this package to the executors and parse a DDL string into Spark and Arrow schemas."""
    ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)
