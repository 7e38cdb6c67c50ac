"""Batch scoring with stored models, and error reports. Queries use the latest model unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.evaluation import reports
from pricewright.evaluation.uncertainty import bootstrap_mae
from pricewright.functions.metrics import STANDARD_METRICS
from pricewright.functions.numbers import is_missing
from pricewright.functions.periods import utc_day
from pricewright.jobs import score_table
from pricewright.models.calibration import CALIBRATED, fit_isotonic_curve
from pricewright.models.least_squares import fit_linear
from pricewright.models.scoring import MODEL_ID, PREDICTION, explain, predict
from pricewright.operators.casting import cast_records
from pricewright.operators.cleaning import (
    filter_finite_rows,
    has_no_infinite_feature,
    filter_usable_rows,
)
from pricewright.operators.lines import encode_lines, parse_usable_lines
from pricewright.operators.neighbours import find_nearest_neighbours
from pricewright.plans.tables import BRAND, LAPTOP_ID, PRICE, Tables
from pricewright.schema import LAPTOP
from pricewright.sources.model_table import newest_model, predict_with_deployed_models
from pricewright.sources.streams import RECEIVED_AT, SENT_AT
from pricewright.streaming.taps import PREVIEW_ROWS
from pricewright.support.folders import new_work_folder


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every offer, priced or not, and tag each prediction with its model id."""
    tables = Tables(spark, folder)
    return score_table(tables.laptops(), tables.path("price_models"), keep=[LAPTOP_ID])


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Break each finite prediction down into feature contributions and identify the top feature."""
    tables = Tables(spark, folder)
    explained_df = explain(
        tables.laptops().filter(has_no_infinite_feature(LAPTOP)), tables.newest_model()
    )
    return explained_df.select(
        LAPTOP_ID,
        *[f"{name}_effect" for name in LAPTOP.features],
        PREDICTION,
        "top_feature",
    )


def row_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable offer's percentage error and squared log error, the per-row terms of MAPE and MSLE."""
    return reports.with_row_errors(
        Tables(spark, folder).scored_laptops().select(LAPTOP_ID, PRICE, PREDICTION),
        PRICE,
    )


def preview_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five offers, ordered by id, whose price and prediction are both positive."""
    positive_df = reports.filter_positive_pairs(
        Tables(spark, folder).scored_laptops(), PRICE
    )
    return (
        positive_df.select(LAPTOP_ID, PRICE, PREDICTION)
        .orderBy(LAPTOP_ID)
        .limit(PREVIEW_ROWS)
    )


def evaluate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard metrics for every stored model on the same offers and flag the best model."""
    tables = Tables(spark, folder)
    return reports.compare_models(tables.usable_laptops(), tables.price_models(), PRICE)


def bootstrap_mae_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each stored model's MAE, to tell real differences from noise."""
    tables = Tables(spark, folder)
    return bootstrap_mae(
        tables.usable_laptops(), tables.price_models(), PRICE, LAPTOP_ID
    )


def metrics_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bias and the standard metrics per brand, to show where a brand-agnostic model performs poorly."""
    return reports.error_report(
        Tables(spark, folder).scored_laptops(),
        PRICE,
        BRAND,
        names=("bias", *STANDARD_METRICS),
    )


def largest_errors_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brand's top five offers by absolute error, to surface bargains, overpricing and typos."""
    largest_errors_df = reports.get_largest_errors(
        Tables(spark, folder).scored_laptops(), PRICE, BRAND, LAPTOP_ID
    )
    return largest_errors_df.select(
        LAPTOP_ID, BRAND, "place", PRICE, PREDICTION, "residual"
    )


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles of absolute error per brand."""
    return reports.error_quantiles(Tables(spark, folder).scored_laptops(), PRICE, BRAND)


def calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and actual prices per prediction decile, numbered from lowest to highest."""
    calibration_df = reports.calibration_report(
        Tables(spark, folder).scored_laptops(), PRICE, LAPTOP_ID, groups=10
    )
    return calibration_df.withColumnRenamed("tile", "decile")


def brand_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's daily and trailing seven-day error on the recorded feed, by UTC send date."""
    tables = Tables(spark, folder)
    dated_df = (
        tables.feed_lines()
        .filter(F.col(SENT_AT).isNotNull())
        .withColumn("sent_day", utc_day(F.col(SENT_AT)))
    )
    scored_df = predict(parse_usable_lines(dated_df, LAPTOP), tables.newest_model())
    return reports.error_trend(scored_df, PRICE, BRAND, "sent_day").withColumnRenamed(
        "n_rows", "n_lines"
    )


def served_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored model's bias and standard metrics on the usable lines received while it was deployed."""
    tables = Tables(spark, folder)
    scored_df = predict_with_deployed_models(
        parse_usable_lines(tables.feed_lines(), LAPTOP),
        tables.path("price_models"),
        RECEIVED_AT,
    )
    return reports.error_report(
        scored_df.dropna(subset=MODEL_ID),
        PRICE,
        MODEL_ID,
        names=("bias", *STANDARD_METRICS),
    )


def replayed_vs_fresh_error(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on all training records and report the error separately for replayed and unseen feed lines.

    A record that encodes to a usable line is itself usable, so records are matched to lines without casting.
    """
    tables = Tables(spark, folder)
    history_df = tables.history_records()
    model = fit_linear(
        filter_usable_rows(cast_records(history_df, LAPTOP), LAPTOP), LAPTOP
    )
    return reports.error_by_novelty(
        tables.feed_lines(), encode_lines(history_df, LAPTOP), model, LAPTOP
    )


def recalibrate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an isotonic calibration curve on the training offers, save it, and apply it to held-out predictions."""
    tables = Tables(spark, folder)
    split = tables.split_laptops()
    latest = newest_model(spark, tables.path("price_models"))
    curve = fit_isotonic_curve(predict(split.train, latest.model), PRICE)
    curve.save(spark, new_work_folder(spark, "curve"), latest.model_id)
    return curve.apply(predict(split.test, latest.model)).select(
        LAPTOP_ID, PRICE, PREDICTION, CALIBRATED
    )


def comparable_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unpriced offer's five nearest priced neighbours in feature space, as price references."""
    laptops_df = Tables(spark, folder).laptops()
    unpriced_df = laptops_df.filter(
        is_missing(F.col(PRICE)) & has_no_infinite_feature(LAPTOP)
    )
    neighbours_df = find_nearest_neighbours(
        unpriced_df,
        filter_finite_rows(laptops_df, LAPTOP.numbers),
        LAPTOP,
        LAPTOP_ID,
        count=5,
    )
    return neighbours_df.withColumnRenamed("comparable_label", "comparable_price")
