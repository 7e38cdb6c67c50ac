"""Queries that parse text into typed records, serialize records back to text, and check for data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import load_history
from pricewright.operators.casting import cast_records, find_rejected_values
from pricewright.operators.csv_lines import audit_csv_lines
from pricewright.operators.lines import (
    LINE,
    encode_lines,
    parse_lines,
    find_roundtrip_mismatches,
)
from pricewright.plans.tables import RECORD_ID, Tables
from pricewright.schema import LAPTOP
from pricewright.sources.streams import MESSAGE_ID
from pricewright.sources.tables import read_table
from pricewright.sources.text_files import write_line_files
from pricewright.support.folders import new_work_folder


def scan_csv_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training files as seven nullable string columns, mapped by position rather than by header."""
    return Tables(spark, folder).csv_records()


def audit_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each training file's header and count lines that are blank or have too few or too many fields."""
    return audit_csv_lines(Tables(spark, folder).history_csv(), LAPTOP)


def load_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training files into a typed table so later runs can skip parsing, then read it back."""
    table_path = new_work_folder(spark, "history")
    load_history(Tables(spark, folder).csv_records(), LAPTOP, table_path)
    return read_table(spark, table_path)


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the training records' numeric columns. Unparseable values become null instead of failing the job."""
    return cast_records(Tables(spark, folder).history_records(), LAPTOP).select(
        RECORD_ID, *LAPTOP.names
    )


def cast_strict_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each value in the training records that a strict cast would reject, with its lenient cast result."""
    return find_rejected_values(
        Tables(spark, folder).history_records(), LAPTOP, RECORD_ID
    )


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the six numeric fields of each recorded feed line exactly as the scoring stream does."""
    return parse_lines(Tables(spark, folder).feed_lines(), LAPTOP).select(
        MESSAGE_ID, *LAPTOP.numbers
    )


def export_history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training records as text files in the feed's line format, and return each record's line."""
    lines_df = encode_lines(Tables(spark, folder).history_records(), LAPTOP).select(
        RECORD_ID, LINE
    )
    write_line_files(lines_df, new_work_folder(spark, "lines"))
    return lines_df


def line_roundtrip_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find training-serving skew: values that parse differently in the feed because an embedded comma shifts fields."""
    return find_roundtrip_mismatches(
        Tables(spark, folder).history_records(), LAPTOP, RECORD_ID
    )
