"""Joins against lookup tables that grow with the data. Table size is always estimated before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast size limit per join, and the hash table overhead per row and per field.
BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_ROW = 32
_FIELD_OVERHEAD_BYTES = 8


def broadcast_if_small(lookup: DataFrame, budget: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if the table fits in ``budget`` bytes, and a sort-merge join otherwise."""
    total_bytes = lookup.agg(F.sum(_estimate_row_bytes(lookup))).first()[0] or 0
    return lookup.hint("broadcast" if total_bytes <= budget else "merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str,
    budget: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join rows to a lookup table with one row per join key, handling key skew.

    ``weight`` names a positive lookup column that measures key frequency. A lookup within the budget
    is broadcast in full. Otherwise only hot keys are broadcast: those whose share of the total weight
    is at least their share of the budget, so together they cannot exceed the budget. Only rows with
    the remaining keys are shuffled, and each of those keys is rare.
    """
    row_bytes = _estimate_row_bytes(lookup)
    total_bytes, total_weight = lookup.agg(F.sum(row_bytes), F.sum(weight)).first()
    if (total_bytes or 0) <= budget:
        return rows.join(F.broadcast(lookup), key, "left")

    is_hot_key = F.col(weight) / total_weight >= row_bytes / budget
    hot_joined_df = rows.join(F.broadcast(lookup.filter(is_hot_key)), key, "left")
    is_resolved = F.col(weight).isNotNull() | F.col(key).isNull()
    cold_joined_df = (
        hot_joined_df.filter(~is_resolved)
        .select(*rows.columns)
        .join(lookup.filter(~is_hot_key).hint("merge"), key, "left")
    )
    return hot_joined_df.filter(is_resolved).unionByName(cold_joined_df)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a join hash table. Complex types are sized by their string representation."""
    variable_width_columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    ]
    byte_lengths = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in variable_width_columns
    ]
    return sum(
        byte_lengths,
        F.lit(_BYTES_PER_ROW + _FIELD_OVERHEAD_BYTES * len(df.columns)).cast("long"),
    )
