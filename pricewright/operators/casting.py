"""Lenient and strict casting of string columns to their schema types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.functions.numbers import parse_as
from pricewright.schema import RecordSchema, require_columns
from pricewright.support.frames import collect_findings, with_columns_once


def cast_records(
    raw_df: DataFrame, schema: RecordSchema, strict: bool = False
) -> DataFrame:
    """Cast the record's string columns to their schema types; other columns pass through.

    By default, unparseable values become null and are left for the imputer. With ``strict``, raises
    ``InvalidInput`` if ``find_rejected_values`` returns any rows.
    """
    require_columns(raw_df, schema.names)
    if strict and (rejected := find_rejected_values(raw_df, schema).first()):
        raise InvalidInput(
            f"{rejected.raw_text!r} is not a valid {rejected.column_name}"
        )
    typed_columns = {
        name: parse_as(F.col(name), schema.fields[name].dataType)
        for name in schema.typed_names
    }
    return with_columns_once(raw_df, typed_columns)


def find_rejected_values(
    raw_df: DataFrame, schema: RecordSchema, *keys: str
) -> DataFrame:
    """Return one row for each value that fails a strict cast. Nulls are always accepted.

    ``lenient_value`` is the result of the default cast. The two casts differ only for values in integer
    columns that are written with a fractional part.
    """
    require_columns(raw_df, schema.typed_names)
    checks = []
    for name in schema.typed_names:
        text = F.col(name)
        data_type = schema.fields[name].dataType
        lenient_value = (
            parse_as(text, data_type)
            if schema.is_integer(name)
            else F.lit(None).cast("int")
        )
        is_rejected = text.isNotNull() & parse_as(text, data_type, strict=True).isNull()
        checks.append(
            (
                is_rejected,
                {
                    "column_name": F.lit(name),
                    "raw_text": text,
                    "lenient_value": lenient_value,
                },
            )
        )
    return collect_findings(raw_df, keys, checks)
