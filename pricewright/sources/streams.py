"""Streaming sources of text lines. Each has a ``line_text`` column; any other columns are passed through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.operators.lines import LINE
from pricewright.schema import require_columns
from pricewright.sources.tables import read_parquet, reading
from pricewright.support.folders import Folder

# Metadata columns of a recorded feed.
MESSAGE_ID = "message_id"
SENT_AT = "sent_at"
RECEIVED_AT = "received_at"

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def max_bytes_per_batch(spark: SparkSession) -> int:
    """Return a micro-batch size limit large enough to use every core but small enough to keep retries cheap."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_line_stream(
    spark: SparkSession, source: str = "text", path: str | None = None, **options: str
) -> DataFrame:
    """Read from any Spark streaming source, such as ``text``, ``parquet``, ``kafka`` or ``socket``.

    A ``value`` column becomes ``line_text``. For file sources, ``path`` is a folder to watch or a single file.
    """
    reader = spark.readStream.format(source).options(**options)
    if source == "parquet":
        if path is None:
            raise InvalidInput("a Parquet stream needs a path")
        reader = reader.schema(read_parquet(spark, path).schema)
    if path is not None:
        if not {"maxfilespertrigger", "maxbytespertrigger"} & {
            name.lower() for name in options
        }:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch(spark))
        if Folder(spark, path).is_file():
            path = _to_glob_pattern(path)
    with reading(path or source):
        lines = reader.load(path)
    if LINE not in lines.columns:
        require_columns(lines, ["value"])
        lines = lines.withColumn(LINE, F.col("value").cast("string")).drop("value")
    return lines


def with_arrival_time(lines: DataFrame) -> DataFrame:
    """Add ``received_at`` as the micro-batch start time, unless the source already provides the column."""
    return (
        lines
        if RECEIVED_AT in lines.columns
        else lines.withColumn(RECEIVED_AT, F.current_timestamp())
    )


def _to_glob_pattern(file_path: str) -> str:
    """Return a glob matching only this file, since streaming file sources accept only folders and globs."""
    return f"{file_path[:-1]}[{file_path[-1]}]"
