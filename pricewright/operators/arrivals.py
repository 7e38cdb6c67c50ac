"""Time-ordered operators that avoid sorting all rows for a key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricewright.functions.periods import MICROSECOND, period_start, utc_day, utc_hour
from pricewright.support.folders import materialize
from pricewright.support.joins import broadcast_if_small

_OUTAGE_COLUMNS = ("silent_from", "silent_until")


def find_outages(
    messages_df: DataFrame,
    id_col: str,
    sent_col: str,
    received_col: str,
    threshold: timedelta,
) -> DataFrame:
    """Return each gap between consecutive arrivals that exceeds ``threshold``, with stats on delayed messages.

    A message is delayed if it was sent strictly within the outage and arrived at or after its end. ``n_held``
    is the distinct count of those messages and ``max_delay_seconds`` is their longest delay. An outage cannot
    fit in a time bucket of length ``threshold``, so only each bucket's first and last arrivals are sorted.
    """
    received_at = F.col(received_col)
    sent_at = F.col(sent_col)
    buckets_df = messages_df.groupBy(period_start(received_at, threshold)).agg(
        F.min(received_at).alias("silent_until"), F.max(received_at).alias("last")
    )
    gaps_df = buckets_df.select(
        F.lag("last").over(Window.orderBy("last")).alias("silent_from"), "silent_until"
    )
    is_outage = (
        F.unix_micros("silent_until") - F.unix_micros("silent_from")
        > threshold // MICROSECOND
    )
    gaps_df = materialize(gaps_df.filter(is_outage), "silences")

    by_day_df = gaps_df.withColumn(
        "_day",
        F.explode(
            F.sequence(*(F.unix_date(utc_day(F.col(name))) for name in _OUTAGE_COLUMNS))
        ),
    )
    is_delayed = (
        (F.col("silent_from") < sent_at)
        & (sent_at < F.col("silent_until"))
        & (received_at >= F.col("silent_until"))
    )
    delayed_df = messages_df.join(
        broadcast_if_small(by_day_df),
        (F.unix_date(utc_day(sent_at)) == F.col("_day")) & is_delayed,
    )
    delay_seconds = (F.unix_micros(received_at) - F.unix_micros(sent_at)) / 1e6
    delay_stats_df = delayed_df.groupBy(*_OUTAGE_COLUMNS).agg(
        F.count_distinct(id_col).alias("n_held"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
    return gaps_df.join(delay_stats_df, list(_OUTAGE_COLUMNS), "left").fillna(
        0, "n_held"
    )


def with_following_min(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the minimum non-null value over strictly later rows with the same keys. Keys must not be null.

    To handle skewed keys, rows are sorted only within hourly buckets, and later hours are
    pre-aggregated to one row each.
    """
    bucketed_df = df.withColumn("_hour", utc_hour(F.col(time_col)))

    def following_window(*partition_cols: str, order_col: str) -> WindowSpec:
        latest_first = Window.partitionBy(*partition_cols).orderBy(
            F.unix_micros(order_col).desc()
        )
        return latest_first.rangeBetween(Window.unboundedPreceding, -1)

    hourly_min_df = bucketed_df.groupBy(*keys, "_hour").agg(
        F.min(value).alias(output_col)
    )
    later_min_df = hourly_min_df.withColumn(
        output_col, F.min(output_col).over(following_window(*keys, order_col="_hour"))
    )
    same_hour_min = F.min(value).over(
        following_window(*keys, "_hour", order_col=time_col)
    )
    joined_df = bucketed_df.join(later_min_df, [*keys, "_hour"])
    return joined_df.select(
        *df.columns, F.least(same_hour_min, F.col(output_col)).alias(output_col)
    )
