"""Plain Parquet tables and append-only tables made of atomically published, numbered partitions.

This module never overwrites or deletes existing data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.errors import InvalidInput
from pricewright.support.folders import Folder
from pricewright.support.frames import create_small_dataframe

# Set by Spark in the thread that runs a micro-batch. The id is stable across restarts from the same checkpoint.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


@contextmanager
def reading(path: str) -> Iterator[None]:
    """Convert an ``AnalysisException`` raised while opening a source to ``InvalidInput``."""
    try:
        yield
    except AnalysisException as error:
        raise InvalidInput(f"cannot read {path}: {error.getCondition()}") from error


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    with reading(path):
        return spark.read.parquet(path)


class NumberedFolders:
    """Write-once Parquet partitions at ``<root>/<name>=<partition_id>``, for micro-batches or table versions.

    Rows are written to a hidden staging folder that is renamed into place, so readers never see partial
    output and retries are idempotent. Like Spark's streaming checkpoints, this requires a file system
    with atomic rename and a single writer per root.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "batch_id") -> None:
        self.spark = spark
        self.root = root
        self.name = name

    def folder(self, partition_id: int) -> Folder:
        return Folder(self.spark, f"{self.root}/{self.name}={partition_id}")

    def has(self, partition_id: int) -> bool:
        return self.folder(partition_id).exists()

    def numbers(self) -> list[int]:
        """Return the published partition ids in ascending order."""
        entries = (
            entry.partition("=") for entry in Folder(self.spark, self.root).names()
        )
        return sorted(
            int(partition_id) for name, _, partition_id in entries if name == self.name
        )

    def last(self) -> int | None:
        """Return the highest published partition id, if any."""
        return max(self.numbers(), default=None)

    def last_before(self, partition_id: int) -> int | None:
        """Return the previous published id, if any. Probes backwards to avoid listing every partition."""
        return next(
            (
                earlier_id
                for earlier_id in reversed(range(partition_id))
                if self.has(earlier_id)
            ),
            None,
        )

    def is_done(self, partition_id: int) -> bool:
        """Return whether the partition is published.

        In a streaming query, raise if another writer published it, since skipping the batch would lose data.
        """
        if not self.has(partition_id):
            return False
        if (marker := self._stream_marker()) and marker not in self.folder(
            partition_id
        ).names():
            raise InvalidInput(
                f"{self.root} holds the output of a stream with another checkpoint"
            )
        return True

    def publish(self, rows: DataFrame, partition_id: int) -> bool:
        """Write the partition atomically and return True, or return False if it is already published."""
        if self.is_done(partition_id):
            return False
        staging_dir = Folder(self.spark, f"{self.root}/_pending-{uuid.uuid4().hex}")
        rows.write.parquet(staging_dir.path)
        if marker := self._stream_marker():
            staging_dir.add_marker(marker)
        staging_dir.move_to(self.folder(partition_id))
        return True

    def read(self, partition_id: int | None, schema: StructType | str) -> DataFrame:
        """Read one partition, or return an empty DataFrame if ``partition_id`` is None."""
        if partition_id is None:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.folder(partition_id).path)

    def read_last(self, schema: StructType | str) -> DataFrame:
        """Read the latest partition, or return an empty DataFrame if none is published."""
        return self.read(self.last(), schema)

    def read_some(
        self, partition_ids: Iterable[int], schema: StructType | str
    ) -> DataFrame:
        """Read one or more published partitions without listing others. The schema may include the partition column."""
        paths = [
            f"{self.root}/{self.name}={partition_id}" for partition_id in partition_ids
        ]
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read all partitions. The schema may include the partition column."""
        if not Folder(self.spark, self.root).exists():
            return self.read(None, schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def _stream_marker(self) -> str | None:
        """Return the name of the marker file that identifies the current query's output, or None outside a stream."""
        query_id = self.spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
        return query_id and f"_stream-{query_id}"


def write_table(rows: DataFrame, path: str) -> None:
    """Replace the table's contents by writing a new version. Active readers keep the version they opened."""
    versions = NumberedFolders(rows.sparkSession, path, "version")
    if not versions.publish(rows, (versions.last() or 0) + 1):
        raise OSError(f"another job is writing {path}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by ``write_table``, or an unversioned Parquet table."""
    versions = NumberedFolders(spark, path, "version")
    latest_version = versions.last()
    return read_parquet(
        spark, path if latest_version is None else versions.folder(latest_version).path
    )
