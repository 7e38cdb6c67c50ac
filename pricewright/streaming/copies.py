"""Deduplicate messages that the feed delivers more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.schema import require_columns
from pricewright.session import is_single_machine, session_settings
from pricewright.streaming.runner import Sink, StreamRun

# Use RocksDB because one state entry per message would not fit in the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_deduplicated_stream(
    df: DataFrame, keys: Sequence[str], sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Start a query that emits one row per key to the sink, in the batch where the key first appears.

    Key state never expires and survives restarts. An aggregation is used because it combines duplicates
    before the shuffle, whereas streaming ``dropDuplicates`` sends every duplicate of a message to the
    same task.
    """
    require_columns(df, keys)
    value_aggs = [F.first(name).alias(name) for name in df.columns if name not in keys]
    deduplicated_df = (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"), *value_aggs
        )
    )
    with session_settings(df.sparkSession, _get_large_state_defaults(df.sparkSession)):
        return run.feed(
            deduplicated_df.filter("_is_new").select(*df.columns), sink, mode="update"
        )


def _get_large_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default settings for large state, excluding any already set on the session."""
    settings = dict(LARGE_STATE_SETTINGS)
    if is_single_machine(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
