"""Split delimited text into fields and join fields into lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line format: unquoted, delimited fields, with a fixed placeholder for missing values.
SEPARATOR = ","
MISSING_VALUE_TEXT = "nan"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regex, ignoring leading and trailing ASCII whitespace."""
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or all ASCII whitespace. A visible first character short-circuits the regex."""
    return (text < "!") & matches(text, "")


def is_missing_text(text: Column) -> Column:
    """Check whether a field is blank or is the missing-value placeholder (case-insensitive)."""
    return matches(text, f"(?i:{MISSING_VALUE_TEXT})?")


def split_fields(line: Column, sep: str = SEPARATOR) -> Column:
    """Split a line on every separator, even inside quotes. Empty fields are preserved."""
    return F.split(line, re.escape(sep))


def split_csv_fields(line: Column, sep: str = SEPARATOR) -> Column:
    """Split a CSV line into fields. Unlike ``from_csv``, this supports a variable number of fields.

    A double-quoted field may contain the single-character separator, and its enclosing quotes are stripped.
    Any other quote is treated as a literal. Only lines containing a quote incur the cost of the CSV regex.
    """
    escaped_sep = re.escape(sep)
    opening_quote = f'(?:"(?=[^"]*+"{escaped_sep}))?+'
    content = f'((?<=")[^"]*+|[^{escaped_sep}]*+)'
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(sep)),
        F.lit(rf'\G{opening_quote}{content}"?{escaped_sep}'),
        1,
    )
    return F.when(line.contains('"'), fields).otherwise(split_fields(line, sep))


def join_fields(
    columns: Sequence[str], sep: str = SEPARATOR, gap: str = MISSING_VALUE_TEXT
) -> Column:
    """Concatenate columns into one unquoted line. Nulls are written as ``gap`` to preserve field positions."""
    return F.concat_ws(
        sep, *[F.coalesce(F.col(name).cast("string"), F.lit(gap)) for name in columns]
    )
