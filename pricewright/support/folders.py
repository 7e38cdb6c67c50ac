"""Hadoop file system helpers and scratch space on storage shared by all executors."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pricewright.errors import InvalidInput
from pricewright.session import is_single_machine, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_ID = uuid.uuid4().hex[:12]
_CLAIM_LOCK = threading.Lock()


class Folder:
    """A path on any Hadoop-compatible file system. Its operations never overwrite existing data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.createNewFile(self._hadoop_path.suffix(f"/{name}"))

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small new file to the directory and return its path."""
        stream = self._files.create(self._hadoop_path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know Spark's default file system."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        ]

    def move_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")


class OwnFolder(Folder):
    """A path that must not exist when this object is created. Only owned directories can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise OSError(f"{path} exists already")

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._hadoop_path)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for a job with no output directory. It is not marked for deletion."""
    return f"{_application_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for intermediate data. It is deleted when the application exits."""
    scratch_root = f"{_application_root(spark)}/scratch-{_RUN_ID}"
    with _CLAIM_LOCK:
        if not Folder(spark, scratch_root).exists():
            OwnFolder(spark, scratch_root).remove_at_exit()
    return f"{scratch_root}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame until the application exits. Use for data that a returned DataFrame still reads."""
    return _write_and_reload(df, new_scratch_folder(df.sparkSession, prefix))


class Scratch:
    """A directory for intermediate tables that survive executor loss and are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = OwnFolder(spark, new_scratch_folder(spark, prefix))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a DataFrame to a scratch table and read it back."""
        return _write_and_reload(
            df, f"{self._folder.path}/{uuid.uuid4().hex}", *partition_by
        )


def _write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write to Parquet and read back. Shuffle files are cleaned up after the write, without waiting for GC."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _application_root(spark: SparkSession) -> str:
    """A path below the folder named in ``spark.checkpoint.dir``, which only a single machine may do without."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_single_machine(spark):
            raise InvalidInput(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = Path(_single_machine_root().name).as_uri()
    return f"{root.rstrip('/')}/pricewright-{sc.applicationId}"


@functools.cache
def _single_machine_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(
        prefix="pricewright-", ignore_cleanup_errors=True
    )
