"""Upsert the feed into a persistent table of the latest offer per configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricewright.models.linear import LinearModel
from pricewright.models.scoring import PREDICTION, predict
from pricewright.operators.cleaning import filter_finite_rows
from pricewright.operators.lines import parse_complete_lines
from pricewright.schema import RecordSchema, require_columns
from pricewright.sources.latest_table import LatestTable
from pricewright.sources.streams import MESSAGE_ID, SENT_AT
from pricewright.streaming.runner import StreamRun


def open_latest_offers_table(
    spark: SparkSession, path: str, schema: RecordSchema
) -> LatestTable:
    """Open the offers table, keyed by all non-label fields. It keeps the latest row by event time, then message id."""
    keys = [name for name in schema.names if name != schema.label]
    table_schema = StructType().add(MESSAGE_ID, "long")
    for name in keys:
        table_schema.add(schema.fields[name])
    table_schema.add(SENT_AT, "timestamp").add(schema.fields[schema.label]).add(
        PREDICTION, "double"
    )
    return LatestTable(spark, path, table_schema, keys, order=[SENT_AT, MESSAGE_ID])


def start_upserting_offers(
    lines: DataFrame,
    model: LinearModel,
    schema: RecordSchema,
    table: LatestTable,
    run: StreamRun,
) -> StreamingQuery:
    """Score offers and upsert them into a table from ``open_latest_offers_table``.

    Only complete lines whose numeric fields are all finite are included.
    """
    require_columns(lines, [MESSAGE_ID, SENT_AT])
    offers_df = predict(
        filter_finite_rows(parse_complete_lines(lines, schema), schema.numbers), model
    )
    return run.feed(offers_df.select(*table.columns.names), table.merge)
