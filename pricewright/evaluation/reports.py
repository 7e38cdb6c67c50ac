"""Prediction error reports. Inputs are valid rows, usually with a ``prediction`` column."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pricewright.functions import metrics
from pricewright.functions.columns import count_true
from pricewright.functions.metrics import STANDARD_METRICS, error_metrics
from pricewright.functions.sketches import approx_quantile
from pricewright.models.linear import LinearModel
from pricewright.models.scoring import (
    MODEL_ID,
    PREDICTION,
    StoredModel,
    predict,
    predict_with_all_models,
)
from pricewright.operators.lines import LINE, parse_usable_lines
from pricewright.operators.ranks import equal_frequency_ranks, values_at_ranks
from pricewright.schema import RecordSchema
from pricewright.support.frames import limit_partitions, create_small_dataframe

# Errors within this relative tolerance are tied, because floating-point sums vary with summation order.
TIE_TOLERANCE = 1e-12


def select_lowest_error(errors: Mapping[Hashable, float | None]) -> Hashable | None:
    """Return the first key tied for the lowest error, or None if all errors are missing."""
    valid_errors = {key: error for key, error in errors.items() if error is not None}
    min_error = min(valid_errors.values(), default=None)
    return next(
        (
            key
            for key in valid_errors
            if math.isclose(valid_errors[key], min_error, rel_tol=TIE_TOLERANCE)
        ),
        None,
    )


def with_row_errors(scored_df: DataFrame, label: str) -> DataFrame:
    """Add each row's absolute percentage error, squared log error and a flag for inclusion in MSLE."""
    metric_cols = F.col(label), F.col(PREDICTION)
    return scored_df.withColumns(
        {
            "abs_percent_error": metrics.abs_percent_error(*metric_cols),
            "is_positive": metrics.both_positive(*metric_cols),
            "log_error": metrics.squared_log_error(*metric_cols),
        }
    )


def filter_positive_pairs(scored_df: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label and prediction are both positive."""
    return scored_df.filter(metrics.both_positive(F.col(label), F.col(PREDICTION)))


def error_report(
    scored_df: DataFrame,
    label: str,
    *keys: str,
    names: Sequence[str] = STANDARD_METRICS,
) -> DataFrame:
    """Compute ``n_rows`` and the named metrics grouped by ``keys``, or globally if no keys are given."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *error_metrics(F.col(label), F.col(PREDICTION), names),
    )


def compare_models(
    df: DataFrame, models: Sequence[StoredModel], label: str
) -> DataFrame:
    """Compute each model's metrics in a single scan and aggregation. Metrics are null for empty input.

    ``is_best`` marks the lowest RMSE, breaking ties in favor of the latest model.
    """
    metric_cols = F.col(label), F.col(PREDICTION)
    counts = F.count("*").alias("n_rows"), F.count_if(
        metrics.both_positive(*metric_cols)
    ).alias("n_positive")
    scored_df = predict_with_all_models(df.drop(MODEL_ID, PREDICTION), models)
    metrics_df = scored_df.groupBy(MODEL_ID).agg(*counts, *error_metrics(*metric_cols))
    default_rows = [
        Row(*metrics_df.columns)(model.model_id, 0, 0, *[None] * len(STANDARD_METRICS))
        for model in models
    ]
    results = sorted(metrics_df.collect() or default_rows)
    best_model_id = select_lowest_error(
        {row[MODEL_ID]: row.rmse for row in reversed(results)}
    )
    output_schema = metrics_df.withColumn("is_best", F.lit(False)).schema
    return create_small_dataframe(
        df.sparkSession,
        [(*row, row[MODEL_ID] == best_model_id) for row in results],
        output_schema,
    )


def get_largest_errors(
    scored_df: DataFrame, label: str, key: str, id_col: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` rows per key by absolute ``residual``, ranked in ``place`` with ties broken by lowest ID.

    Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    rank_window = Window.partitionBy(key).orderBy(F.abs("residual").desc(), id_col)
    return (
        scored_df.withColumn("residual", F.col(label) - F.col(PREDICTION))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )


def error_quantiles(
    scored_df: DataFrame,
    label: str,
    key: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return the exact row count and approximate absolute error quantiles (``p<percentile>``) per key."""
    quantiles = approx_quantile(
        F.col("error"), [percentile / 100 for percentile in percentiles]
    )
    return (
        limit_partitions(
            scored_df.select(
                key, F.abs(F.col(label) - F.col(PREDICTION)).alias("error")
            )
        )
        .groupBy(key)
        .agg(
            F.count("*").alias("n_rows"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def calibration_report(
    scored_df: DataFrame, label: str, id_col: str, groups: int = 10
) -> DataFrame:
    """Compare predicted and actual values in equal-frequency bins (``tile``), ordered by prediction and ID.

    Bin boundaries come from an exact rank search, because a window would sort all rows in a single task.
    """
    actual = F.col(label)
    prediction = F.col(PREDICTION)
    tiebreaker = F.col(id_col)
    boundaries = values_at_ranks(
        scored_df, [PREDICTION], equal_frequency_ranks(groups), id_col
    )[PREDICTION].found
    exceeds_boundaries = (
        (prediction > boundary.value)
        | ((prediction == boundary.value) & (tiebreaker > boundary.tie))
        for boundary in boundaries
    )
    return scored_df.groupBy((1 + count_true(exceeds_boundaries)).alias("tile")).agg(
        F.count("*").alias("n_rows"),
        F.min(prediction).alias("min_prediction"),
        F.max(prediction).alias("max_prediction"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg(actual).alias(f"mean_{label}"),
        metrics.mae(actual, prediction).alias("mae"),
    )


def error_trend(
    scored_df: DataFrame, label: str, key: str, date_col: str, window_days: int = 7
) -> DataFrame:
    """Compute daily bias, daily MAE and row-weighted rolling MAE over ``window_days`` days for each key.

    The window runs over daily aggregates, so each window partition has at most one row per date.
    """
    rolling_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    rolling_mae = F.sum(F.col("mae") * F.col("n_rows")).over(rolling_window) / F.sum(
        "n_rows"
    ).over(rolling_window)
    return error_report(
        scored_df, label, key, date_col, names=("bias", "mae")
    ).withColumn(f"mae_{window_days}d", rolling_mae)


def error_by_novelty(
    lines: DataFrame, known_lines: DataFrame, model: LinearModel, schema: RecordSchema
) -> DataFrame:
    """Compute error metrics on valid lines, grouped by whether they appear in ``known_lines`` (``replayed``).

    Both inputs are unioned and aggregated by line text. Unlike a join, this lets partial aggregation
    collapse duplicates before the shuffle, and each distinct line is parsed only once.
    """
    line_count = F.col("copies")
    line_counts_df = (
        lines.select(LINE, F.lit(False).alias("is_known"))
        .unionByName(known_lines.select(LINE, F.lit(True).alias("is_known")))
        .groupBy(LINE)
        .agg(
            F.count_if(~F.col("is_known")).alias("copies"),
            F.bool_or("is_known").alias("replayed"),
        )
        .filter(line_count > 0)
    )
    error = F.col(schema.label) - F.col(PREDICTION)
    return (
        predict(parse_usable_lines(line_counts_df, schema), model)
        .groupBy("replayed")
        .agg(
            F.sum(line_count).alias("n_lines"),
            (F.sum(line_count * F.abs(error)) / F.sum(line_count)).alias("mae"),
            F.sqrt(F.sum(line_count * error * error) / F.sum(line_count)).alias("rmse"),
        )
    )
