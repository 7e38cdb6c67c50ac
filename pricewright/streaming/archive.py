"""Archive the raw feed for later replay or training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.periods import utc_day
from pricewright.schema import require_columns
from pricewright.sources.streams import RECEIVED_AT
from pricewright.streaming.runner import StreamRun

RECEIVED_DAY = "received_day"


def start_archiving(lines: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Write every row unchanged to Parquet, partitioned by UTC arrival date.

    Spark's file sink logs the files of each committed batch, so readers of ``path`` see each row exactly
    once. Rows are not repartitioned by date, as that would send a high-volume day to a single task.
    """
    require_columns(lines, [RECEIVED_AT])
    archive_df = lines.withColumn(RECEIVED_DAY, utc_day(F.col(RECEIVED_AT)))
    return run.start(
        archive_df.writeStream.format("parquet")
        .partitionBy(RECEIVED_DAY)
        .option("path", path)
    )
