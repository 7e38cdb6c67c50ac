"""Stream monitoring: micro-batch previews and a dead-letter store for failed batches."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.operators.lines import LINE
from pricewright.sources.tables import NumberedFolders
from pricewright.streaming.runner import Sink
from pricewright.support.frames import create_small_dataframe

# Number of rows shown in a batch preview and in a failure report.
PREVIEW_ROWS = 5
FAILURE_SAMPLE_ROWS = 3

FAILURE_REPORT_SCHEMA = "error string, n_lines long, sample_lines array<string>"

log = logging.getLogger(__name__)


def show_batch(rows: DataFrame, batch_id: int) -> None:
    """Print a batch preview to the console."""
    print(f"Batch {batch_id}")
    rows.show(truncate=False)


def with_preview(
    sink: Sink,
    columns: Sequence[str],
    viewer: Sink = show_batch,
    rows: int = PREVIEW_ROWS,
) -> Sink:
    """Wrap a sink to also send the selected columns of each batch's first few rows to ``viewer``."""

    def write_and_preview(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df, batch_id)
        preview_df = batch_df.select(*columns)
        viewer(
            create_small_dataframe(
                batch_df.sparkSession, preview_df.take(rows), preview_df.schema
            ),
            batch_id,
        )

    return write_and_preview


class DeadLetterStore:
    """A directory that stores all lines of each failed batch, along with an error report."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = NumberedFolders(spark, f"{path}/lines")
        self._reports = NumberedFolders(spark, f"{path}/reports")

    def guard(self, sink: Sink) -> Sink:
        """Wrap a sink to dead-letter failed batches. The query still fails if the dead-letter write fails."""

        def write_or_dead_letter(batch_df: DataFrame, batch_id: int) -> None:
            if self._reports.is_done(batch_id):
                return
            try:
                sink(batch_df, batch_id)
            except Exception as error:
                self._set_aside(batch_df, batch_id, error)

        return write_or_dead_letter

    def reports(self) -> DataFrame:
        """Return one row per failed batch with its error, line count and up to three sample lines."""
        return self._reports.read_all(f"{FAILURE_REPORT_SCHEMA}, batch_id long")

    def lines(self, schema: StructType | str) -> DataFrame:
        """Return the lines of all failed batches, for reprocessing once the cause is fixed."""
        return self._lines.read_all(schema)

    def _set_aside(self, batch_df: DataFrame, batch_id: int, error: Exception) -> None:
        self._lines.publish(batch_df, batch_id)
        stored_df = self._lines.read(batch_id, batch_df.schema)
        sample = [row[LINE] for row in stored_df.take(FAILURE_SAMPLE_ROWS)]
        reason = f"{type(error).__name__}: {error}"
        log.warning(
            "batch %d failed and was set aside (%s); some of its lines: %r",
            batch_id,
            reason,
            sample,
        )
        report_df = create_small_dataframe(
            stored_df.sparkSession,
            [(reason, stored_df.count(), sample)],
            FAILURE_REPORT_SCHEMA,
        )
        self._reports.publish(report_df, batch_id)
