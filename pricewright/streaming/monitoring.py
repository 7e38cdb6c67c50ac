"""Streaming reports on model performance and feature drift from the training data.

Reports are small and published in full after every batch. The latest batch folder holds the current snapshot.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.columns import to_struct_array
from pricewright.functions.metrics import error_metrics
from pricewright.functions.numbers import finite_or_null
from pricewright.functions.periods import utc_hour
from pricewright.models.linear import LinearModel
from pricewright.models.scoring import PREDICTION, predict
from pricewright.operators.cleaning import is_usable
from pricewright.operators.features import FeatureScale, Preparation
from pricewright.operators.lines import (
    has_all_fields,
    parse_lines,
    parse_usable_lines,
    parse_complete_lines,
)
from pricewright.schema import RecordSchema, require_columns
from pricewright.session import session_settings
from pricewright.sources.streams import MESSAGE_ID, RECEIVED_AT, SENT_AT
from pricewright.sources.tables import NumberedFolders
from pricewright.streaming.copies import start_deduplicated_stream
from pricewright.streaming.runner import StreamRun, folder_sink

# Reports have only a few rows per day and are partially aggregated before the shuffle. Using a cluster's
# thousands of shuffle partitions would only create thousands of small state and output files per batch.
REPORT_PARTITIONS = 4


def compute_running_metrics(
    lines: DataFrame, model: LinearModel, schema: RecordSchema
) -> DataFrame:
    """Return one row with the total and usable line counts, and the five error metrics over usable lines."""
    usable_label = F.when(
        has_all_fields(schema) & is_usable(schema), F.col(schema.label)
    )
    scored_df = predict(parse_lines(lines, schema), model).withColumn(
        schema.label, usable_label
    )
    return scored_df.agg(
        F.count("*").alias("n_lines"),
        F.count(schema.label).alias("n_used"),
        *error_metrics(F.col(schema.label), F.col(PREDICTION)),
    )


def compute_feature_shift(
    lines: DataFrame,
    training_stats: Preparation,
    schema: RecordSchema,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Compute each feature's mean and shift per sliding event-time window.

    The shift is the difference from the training mean, in training standard deviations. There is no
    watermark, so late data always updates its windows. Each window takes one row of state.
    """
    require_columns(lines, [SENT_AT])

    def build_feature_aggs(scale: FeatureScale) -> dict[str, Column]:
        value = finite_or_null(F.col(scale.name))
        return {
            "feature": F.lit(scale.name),
            "n_lines": F.count("*"),
            "n_finite": F.count(value),
            "mean_value": F.avg(value),
            "shift": F.try_divide(F.avg(value) - scale.mean, F.lit(scale.std)),
        }

    return (
        parse_complete_lines(lines, schema)
        .groupBy(F.window(SENT_AT, window, slide))
        .agg(
            to_struct_array(map(build_feature_aggs, training_stats.scales)).alias(
                "features"
            )
        )
        .select(F.col("window.start").alias("window_start"), F.inline("features"))
    )


def start_report(report_df: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Publish an aggregate, such as ``compute_running_metrics`` or ``compute_feature_shift``, after every batch."""
    spark = report_df.sparkSession
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(REPORT_PARTITIONS)}
    ):
        return run.feed(report_df, folder_sink(spark, path), mode="complete")


def start_hourly_error(
    lines: DataFrame,
    model: LinearModel,
    schema: RecordSchema,
    path: str,
    run: StreamRun,
    allowed_lateness: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Publish bias, MAE and RMSE per UTC event-time hour, for usable messages within ``allowed_lateness``.

    Lateness is determined by each line's own ``sent_at`` and ``received_at``, and deduplication state is
    kept on disk without a watermark. Results therefore do not depend on file order or batch boundaries,
    and one sender's clock skew cannot cause other lines to be treated as late.
    """
    require_columns(lines, [MESSAGE_ID, SENT_AT, RECEIVED_AT])
    on_time_df = lines.filter(F.col(SENT_AT) >= F.col(RECEIVED_AT) - allowed_lateness)
    errors_df = predict(parse_usable_lines(on_time_df, schema), model).select(
        MESSAGE_ID,
        utc_hour(F.col(SENT_AT)).alias("window_start"),
        (F.col(PREDICTION) - F.col(schema.label)).alias("error"),
    )
    reports = NumberedFolders(lines.sparkSession, path)
    publish = folder_sink(lines.sparkSession, path)

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        row_metrics_df = batch_df.selectExpr(
            "window_start",
            "1L n_lines",
            "error bias",
            "abs(error) mae",
            "abs(error) rmse",
        )
        previous_df = reports.read(reports.last_before(batch_id), row_metrics_df.schema)
        publish(
            _merge_error_metrics(
                row_metrics_df.unionByName(previous_df), "window_start"
            ).coalesce(REPORT_PARTITIONS),
            batch_id,
        )

    return start_deduplicated_stream(errors_df, [MESSAGE_ID], update_report, run)


def _merge_error_metrics(metrics_df: DataFrame, key: str) -> DataFrame:
    """Merge partial (n_lines, bias, mae, rmse) aggregates by key. They must cover disjoint sets of lines."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("n_lines")) / F.sum("n_lines")

    return metrics_df.groupBy(key).agg(
        F.sum("n_lines").alias("n_lines"),
        weighted_mean(F.col("bias")).alias("bias"),
        weighted_mean(F.col("mae")).alias("mae"),
        F.sqrt(weighted_mean(F.col("rmse") * F.col("rmse"))).alias("rmse"),
    )
