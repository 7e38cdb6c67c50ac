"""Parse CSV files stored in a table with one (file_id, line_no, line_text) row per line.

Parsing matches that of CSV files on disk. Blank lines are ignored. The first non-blank line of each
file is treated as the header and skipped, regardless of content. Fields are mapped by position: missing
and empty fields become null, extra fields are dropped, and nothing is trimmed or cast.

A file's lines are never shuffled into one partition, so one huge file costs no more than many small ones.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.text import SEPARATOR, is_blank, split_csv_fields
from pricewright.schema import RecordSchema, require_columns
from pricewright.support.folders import materialize
from pricewright.support.joins import broadcast_if_small

LINE_COLUMNS = ("file_id", "line_no", "line_text")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def filter_record_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and headers. Headers are located with an aggregation and removed with an anti-join."""
    require_columns(lines_df, LINE_COLUMNS)
    non_blank_df = lines_df.filter(~is_blank(F.col("line_text")))
    headers_df = materialize(
        non_blank_df.groupBy("file_id").agg(F.min("line_no").alias("line_no")),
        "csv-headers",
    )
    return non_blank_df.join(
        broadcast_if_small(headers_df), ["file_id", "line_no"], "left_anti"
    )


def csv_records(
    lines_df: DataFrame, schema: RecordSchema, sep: str = SEPARATOR
) -> DataFrame:
    """Parse the records of all files into the schema's columns as strings, without type inference."""
    fields_df = filter_record_lines(lines_df).select(
        split_csv_fields(F.col("line_text"), sep).alias("fields")
    )
    return fields_df.select(
        *[
            F.nullif(F.get("fields", position), F.lit("")).alias(name)
            for position, name in enumerate(schema.names)
        ]
    )


def audit_csv_lines(
    lines_df: DataFrame, schema: RecordSchema, sep: str = SEPARATOR
) -> DataFrame:
    """Report, per file, the header and field count mismatches that positional parsing would silently accept.

    A single aggregation counts the lines matching each condition and finds the first match. The header
    matches a condition if that first match is also the file's first non-blank line.
    """
    require_columns(lines_df, LINE_COLUMNS)
    text = F.col("line_text")
    field_count = F.col("width")
    is_non_blank = field_count.isNotNull()

    def header_matches(condition: Column) -> Column:
        first_match, first_non_blank = (
            F.min(F.when(cond, F.col("line_no"))) for cond in (condition, is_non_blank)
        )
        return F.coalesce(first_match == first_non_blank, F.lit(False))

    def count_records(condition: Column) -> Column:
        return F.count_if(condition) - header_matches(condition).cast("int")

    return (
        lines_df.withColumn(
            "width", F.when(~is_blank(text), F.size(split_csv_fields(text, sep)))
        )
        .groupBy("file_id")
        .agg(
            header_matches(text.rlike(_header_pattern(schema, sep))).alias("header_ok"),
            count_records(is_non_blank).alias("n_records"),
            F.count_if(~is_non_blank).alias("n_blank"),
            count_records(field_count < len(schema.names)).alias("n_short"),
            count_records(field_count > len(schema.names)).alias("n_long"),
        )
    )


def _header_pattern(schema: RecordSchema, sep: str) -> str:
    """Build a regex for the field names in order, optionally quoted, ignoring ASCII case, outer spaces and a BOM."""
    name_patterns = (f" *+{re.escape(name)} *+" for name in schema.names)
    fields_pattern = re.escape(sep).join(
        f'(?:{pattern}|"{pattern}")' for pattern in name_patterns
    )
    return rf"(?i)\A{BYTE_ORDER_MARK}?{fields_pattern}\z"
