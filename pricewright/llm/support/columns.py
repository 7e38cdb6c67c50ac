"""Document column definitions and helpers for adding result columns alongside a caller's existing columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"


def text_or_empty(name: str = TEXT) -> Column:
    """Cast a column to valid UTF-8 text, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate ids. As a struct, it is null-safe."""
    return F.struct(
        F.col(DOC_ID).alias("id"),
        F.xxhash64(F.col(TEXT).cast("string")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def column_type_ddl(df: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.select(name).dtypes[0][1]


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id, text and a ``document`` struct that protects all input columns from being overwritten."""
    return docs.select(F.struct("*").alias("document"), DOC_ID, TEXT)


def unwrap_documents(df: DataFrame, text: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_documents``, replacing the text with ``text``."""
    return df.select(F.col("document").withField(TEXT, text).alias("document")).select(
        "document.*"
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same names.

    The struct is exploded from a single-element array, because Spark would otherwise recompute it
    for a downstream filter on one of its fields.
    """
    result_col = unique_column_name(df, "result")
    computed = df.withColumn(result_col, F.explode(F.array(struct)))
    return (
        computed.drop(*computed.schema[result_col].dataType.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )
