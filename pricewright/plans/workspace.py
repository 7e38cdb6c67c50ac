"""Checkpoint and output locations for the built-in streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.sources.tables import NumberedFolders
from pricewright.streaming.runner import Sink, StreamRun, folder_sink
from pricewright.support.folders import new_work_folder


class Workspace:
    """A new working directory for one streaming job. All runs in the workspace share one checkpoint."""

    def __init__(self, spark: SparkSession, job_name: str) -> None:
        self._spark = spark
        self._root = new_work_folder(spark, job_name)
        self.until_drained = StreamRun(self.path("checkpoint"), drain=True)

    def path(self, output_name: str) -> str:
        """Return the path of the named output."""
        return f"{self._root}/{output_name}"

    def sink(self, output_name: str) -> Sink:
        """Return a sink that writes each batch once to the named output."""
        return folder_sink(self._spark, self.path(output_name))

    def all_batches(self, output_name: str, schema_ddl: str) -> DataFrame:
        """Read all batches of an output, selecting the columns in ``schema_ddl``, which may include ``batch_id``."""
        schema = StructType.fromDDL(schema_ddl)
        return (
            NumberedFolders(self._spark, self.path(output_name))
            .read_all(schema)
            .select(*schema.names)
        )

    def last_batch(self, output_name: str, schema: StructType | str) -> DataFrame:
        """Read the latest batch written to an output."""
        return NumberedFolders(self._spark, self.path(output_name)).read_last(schema)
