"""DataFrame utilities for bounded transfers to and from the driver, caching and single-pass computation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.errors import InvalidInput
from pricewright.functions.columns import to_struct_array, alias_columns

MAX_MERGED_TASKS = 20_000

# Files are split by compressed size, but a 10-byte row on disk takes about 150 bytes in MLlib's random forest cache.
CACHED_ROWS_PER_TASK = 500_000


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows. Using Arrow embeds them in the plan, so no Python worker has to start."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise ``InvalidInput`` rather than truncate if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise InvalidInput(f"expected at most {max_rows} {description}")
    return collected


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def for_many_passes(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but populate the cache eagerly on all cores, with a bounded partition size.

    The input is repartitioned only if its partitions are too few or too large.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    with cached(
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    ) as cached_df:
        total_rows, max_partition_rows = (
            cached_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if (max_partition_rows or 0) <= CACHED_ROWS_PER_TASK:
            yield cached_df
            return
        num_partitions = num_cores * math.ceil(
            total_rows / (num_cores * CACHED_ROWS_PER_TASK)
        )
        # Row order after a shuffle is nondeterministic, and a seeded fit is only reproducible with a fixed order.
        with cached(
            cached_df.repartition(num_partitions).sortWithinPartitions(
                F.xxhash64(*cached_df.columns)
            )
        ) as repartitioned_df:
            repartitioned_df.count()
            cached_df.unpersist()
            yield repartitioned_df


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce, without a shuffle, to cap the number of sketches or top-N results that a single task must merge."""
    return rows.coalesce(MAX_MERGED_TASKS)


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions only once.

    Predicate pushdown inlines projected expressions into downstream filters, so a string would be
    parsed again for every condition on its value. Spark does not push filters on a generator's output
    below the generator, so this uses one that yields exactly one row per input row.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    column_order = list(dict.fromkeys([*rows.columns, *columns]))
    return rows.select(
        *passthrough_columns, F.inline(to_struct_array([columns]))
    ).select(*column_order)


def aggregate_as_rows(
    rows: DataFrame, aggregations: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute several rows of aggregates in one pass. Every row is returned even if the input is empty."""
    return rows.agg(to_struct_array(aggregations).alias("results")).select(
        F.inline("results")
    )


def collect_findings(
    rows: DataFrame,
    keys: Sequence[str],
    checks: Sequence[tuple[Column, Mapping[str, Column]]],
) -> DataFrame:
    """Return one row per input row and matching (condition, columns) check, with the keys and those columns."""
    findings = F.array(
        *[
            F.when(condition, F.struct(*alias_columns(columns)))
            for condition, columns in checks
        ]
    )
    exploded_df = rows.select(*keys, F.explode(findings).alias("finding"))
    return exploded_df.where(F.col("finding").isNotNull()).select(*keys, "finding.*")
