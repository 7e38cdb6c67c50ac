"""Encode and parse the feed's delimited lines. All operators support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import any_of, alias_columns
from pricewright.functions.numbers import nan_to_null
from pricewright.functions.text import (
    SEPARATOR,
    is_blank,
    is_missing_text,
    join_fields,
    split_fields,
)
from pricewright.operators.casting import cast_records
from pricewright.operators.cleaning import filter_usable_rows
from pricewright.schema import RecordSchema, require_columns
from pricewright.support.frames import collect_findings, with_columns_once

LINE = "line_text"
STATUS = "status"
WELL_FORMED = "ok"
FIELD_COUNT = "n_fields"
_FIELDS = "_fields"


def encode_lines(
    records_df: DataFrame, schema: RecordSchema, sep: str = SEPARATOR
) -> DataFrame:
    """Add each record's encoded line. The format has no quoting, so a separator inside a field shifts later fields."""
    require_columns(records_df, schema.names)
    return records_df.withColumn(LINE, join_fields(schema.names, sep))


def parse_lines(
    lines_df: DataFrame, schema: RecordSchema, sep: str = SEPARATOR
) -> DataFrame:
    """Add the record's typed fields, mapped by position, and ``n_fields``.

    Malformed lines are kept and never raise: missing and unparseable fields are null, and extra fields are ignored.
    """
    return _parse_with_raw_fields(lines_df, schema, sep).drop(_FIELDS)


def has_all_fields(schema: RecordSchema) -> Column:
    """Whether a parsed line's field count matches the schema, which rules out shifted fields."""
    return F.col(FIELD_COUNT) == len(schema.names)


def parse_complete_lines(lines_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse lines and keep those whose field count matches the schema."""
    return parse_lines(lines_df, schema).filter(has_all_fields(schema))


def parse_usable_lines(lines_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse lines and keep those that are valid for training or evaluation."""
    return filter_usable_rows(parse_complete_lines(lines_df, schema), schema)


def classify_lines(
    lines_df: DataFrame, schema: RecordSchema, sep: str = SEPARATOR
) -> DataFrame:
    """Parse lines and add ``status``: the first of blank, short, long and unreadable that applies, else ok."""
    raw_fields = _extract_raw_fields(schema)
    is_unreadable = any_of(
        F.col(name).isNull() & ~is_missing_text(raw_fields[name])
        for name in schema.typed_names
    )
    status = (
        F.when(is_blank(F.col(LINE)), "blank")
        .when(F.col(FIELD_COUNT) < len(schema.names), "short")
        .when(F.col(FIELD_COUNT) > len(schema.names), "long")
        .when(is_unreadable, "unreadable")
        .otherwise(WELL_FORMED)
    )
    return (
        _parse_with_raw_fields(lines_df, schema, sep)
        .withColumn(STATUS, status)
        .drop(_FIELDS)
    )


def find_roundtrip_mismatches(
    raw_df: DataFrame, schema: RecordSchema, *keys: str
) -> DataFrame:
    """Return the numeric values that differ between a direct cast and an encode/parse round trip.

    Models treat both NaN and null as missing, so only a separator inside a field can change a value.
    Records without one are filtered out before parsing.
    """
    at_risk_df = raw_df.filter(
        any_of(F.col(name).contains(SEPARATOR) for name in schema.names)
    )
    direct_values = {
        f"{name}_direct": nan_to_null(F.col(name)) for name in schema.numbers
    }
    encoded_df = cast_records(encode_lines(at_risk_df, schema), schema).select(
        *keys, LINE, *alias_columns(direct_values)
    )

    def build_check(name: str) -> tuple[Column, dict[str, Column]]:
        before = F.col(f"{name}_direct")
        after = nan_to_null(F.col(name))
        return ~before.eqNullSafe(after), {
            "column_name": F.lit(name),
            "batch_value": before,
            "stream_value": after,
        }

    return collect_findings(
        parse_lines(encoded_df, schema),
        keys,
        [build_check(name) for name in schema.numbers],
    )


def _extract_raw_fields(schema: RecordSchema) -> dict[str, Column]:
    return {
        name: F.get(_FIELDS, position) for position, name in enumerate(schema.names)
    }


def _parse_with_raw_fields(
    lines_df: DataFrame, schema: RecordSchema, sep: str
) -> DataFrame:
    """Parse lines, keeping the raw field array.

    Extracting the strings in a separate projection keeps the generated code for the casts small.
    """
    require_columns(lines_df, [LINE])
    split_df = lines_df.withColumn(_FIELDS, split_fields(F.col(LINE), sep))
    return cast_records(
        with_columns_once(
            split_df, {**_extract_raw_fields(schema), FIELD_COUNT: F.size(_FIELDS)}
        ),
        schema,
    )
