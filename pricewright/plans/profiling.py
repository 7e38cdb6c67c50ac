"""Queries that profile the input data and monitor the feed for drift and outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.periods import utc_week
from pricewright.models.price_index import compute_price_index
from pricewright.operators.arrivals import find_outages
from pricewright.operators.cleaning import filter_finite_rows
from pricewright.operators.lines import parse_complete_lines
from pricewright.operators.profiling import (
    compute_correlations,
    profile_raw_numbers,
    sketch_numeric_columns,
    compute_stability_index,
)
from pricewright.plans.tables import PRICE, Tables
from pricewright.schema import LAPTOP
from pricewright.sources.streams import MESSAGE_ID, RECEIVED_AT, SENT_AT


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw numeric column: missing, unparseable and infinite counts, range, mean and standard deviation."""
    return profile_raw_numbers(Tables(spark, folder).history_records(), LAPTOP)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and distinct count of each numeric offer column in one pass with fixed memory."""
    return sketch_numeric_columns(Tables(spark, folder).laptops(), LAPTOP.numbers)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the features and the price, to identify weak or redundant features."""
    return compute_correlations(Tables(spark, folder).laptops(), LAPTOP)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population stability index of the feed against the offers, for each feature and the price."""
    tables = Tables(spark, folder)
    return compute_stability_index(
        tables.laptops(),
        parse_complete_lines(tables.feed_lines(), LAPTOP),
        LAPTOP.numbers,
    )


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find arrival gaps over 15 minutes and count delayed messages, which distinguish an outage from an idle feed."""
    return find_outages(
        Tables(spark, folder).feed_lines(),
        MESSAGE_ID,
        SENT_AT,
        RECEIVED_AT,
        timedelta(minutes=15),
    )


def weekly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feed's unadjusted and quality-adjusted price index by week sent, after deduplicating messages."""
    offers_df = filter_finite_rows(
        parse_complete_lines(Tables(spark, folder).feed_lines(), LAPTOP), LAPTOP.numbers
    )
    valid_df = offers_df.filter((F.col(PRICE) > 0) & F.col(SENT_AT).isNotNull())
    deduplicated_df = valid_df.select(
        MESSAGE_ID, utc_week(F.col(SENT_AT)).alias("week_start"), *LAPTOP.numbers
    ).distinct()
    return compute_price_index(deduplicated_df, LAPTOP, "week_start").withColumnRenamed(
        "n_rows", "n_lines"
    )
