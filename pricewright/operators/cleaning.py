"""Filters that select the typed rows a model can use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import NotEnoughData
from pricewright.functions.columns import all_of
from pricewright.functions.numbers import is_finite, is_infinite, is_missing
from pricewright.schema import RecordSchema


def require_non_empty(df: DataFrame, error_message: str) -> DataFrame:
    """Return ``df``, or raise ``NotEnoughData`` if it is empty. The check stops at the first row found."""
    if df.isEmpty():
        raise NotEnoughData(error_message)
    return df


def filter_labelled_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Return the rows whose label is neither null nor NaN. Other columns may have missing values."""
    return df.filter(~is_missing(F.col(label_col)))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which all the given columns are finite."""
    return df.filter(all_of(is_finite(F.col(name)) for name in columns))


def has_no_infinite_feature(schema: RecordSchema) -> Column:
    """Whether no feature is infinite, as a finite prediction requires. Unlike nulls, infinities are not imputed."""
    return all_of(
        ~is_infinite(F.col(name))
        for name in schema.features
        if not schema.is_integer(name)
    )


def is_usable(schema: RecordSchema) -> Column:
    """Whether a row is valid for training or evaluation. A single infinite value would corrupt the means."""
    return is_finite(F.col(schema.label)) & has_no_infinite_feature(schema)


def filter_usable_rows(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the rows with a finite label and no infinite feature."""
    return df.filter(is_usable(schema))
