"""Streaming query startup and the sinks shared by streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricewright.sources.tables import NumberedFolders

# Default trigger interval between micro-batches.
DEFAULT_INTERVAL = "15 seconds"

# A sink receives each micro-batch and its id. The last batch may be replayed after a crash.
Sink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings. With ``drain``, the query processes the available data and then stops.

    A checkpoint is tied to its job's output directories: reset both or neither.
    """

    checkpoint: str
    interval: str = DEFAULT_INTERVAL
    drain: bool = False

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", f"{self.checkpoint}/progress")
            .trigger(**trigger)
            .start()
        )

    def feed(self, df: DataFrame, sink: Sink, mode: str = "append") -> StreamingQuery:
        """Start a ``foreachBatch`` query. A sink error fails the query, and a restart retries that batch."""
        return self.start(df.writeStream.outputMode(mode).foreachBatch(sink))


def folder_sink(spark: SparkSession, path: str) -> Sink:
    """Return a sink that writes each batch exactly once, to ``<path>/batch_id=<id>``."""
    batch_folders = NumberedFolders(spark, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_folders.publish(batch_df, batch_id):
            # Force evaluation: a stateful query only commits its state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return write_batch


def skip_empty_batches(sink: Sink) -> Sink:
    """Wrap a sink so that it is only called for non-empty batches."""

    def write_if_not_empty(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            sink(batch_df, batch_id)

    return write_if_not_empty
