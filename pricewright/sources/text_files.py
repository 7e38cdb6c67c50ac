"""Text file I/O: historical CSV data for training and raw lines for the scoring stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.text import SEPARATOR
from pricewright.operators.lines import LINE
from pricewright.schema import RecordSchema, require_columns
from pricewright.sources.tables import reading

# Exceeding maxColumns fails Spark's CSV reader in any mode, and missing line terminators easily exceed the default.
MAX_CSV_FIELDS = 1_000_000


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: RecordSchema,
    header: bool = True,
    sep: str = SEPARATOR,
) -> DataFrame:
    """Read a CSV file or folder with the schema's columns as strings, without type inference.

    Header names are ignored and fields are mapped by position. Missing and empty fields become null,
    and extra fields are dropped. Spark splits large files across tasks.
    """
    with reading(path):
        return spark.read.csv(
            path,
            schema.as_text,
            sep,
            header=header,
            mode="PERMISSIVE",
            maxColumns=MAX_CSV_FIELDS,
        )


def write_line_files(lines: DataFrame, path: str, append: bool = False) -> None:
    """Write only the line column as headerless UTF-8 text files, one per task.

    ``path`` must not exist unless ``append`` is set. Use ``append`` to feed a stream watching the folder.
    """
    require_columns(lines, [LINE])
    lines.select(LINE).write.mode("append" if append else "errorifexists").text(path)
