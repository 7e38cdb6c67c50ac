"""Validation of the linear price model: alternative splits, tuning, prediction intervals and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.evaluation import diagnostics, validation
from pricewright.evaluation.uncertainty import predict_with_intervals
from pricewright.models.scoring import PREDICTION
from pricewright.operators.lines import parse_usable_lines
from pricewright.plans.tables import LAPTOP_ID, PRICE, Tables
from pricewright.schema import LAPTOP
from pricewright.sources.streams import RECEIVED_AT, SENT_AT


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation on the usable offers and return the standard metrics per fold."""
    return validation.cross_validate(
        Tables(spark, folder).usable_laptops(), LAPTOP, F.col(LAPTOP_ID)
    )


def tune_ridge_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate five ridge penalties on a 60/20/20 split, selecting the best on the validation set only."""
    return validation.tune_ridge(
        Tables(spark, folder).usable_laptops(), LAPTOP, F.col(LAPTOP_ID)
    )


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Report the errors of models trained on 5% to 80% of the offers, to show whether more data would help."""
    return validation.learning_curve(
        Tables(spark, folder).usable_laptops(), LAPTOP, F.col(LAPTOP_ID)
    )


def forward_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily add the feature that most reduces training error, and report the errors after each step."""
    return validation.forward_select_features(
        Tables(spark, folder).usable_laptops(), LAPTOP, F.col(LAPTOP_ID)
    )


def weekly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest weekly retraining: fit each Monday on the feed so far and evaluate on the week that follows."""
    records_df = parse_usable_lines(Tables(spark, folder).feed_lines(), LAPTOP)
    return validation.backtest_weekly(
        records_df, LAPTOP, happened=SENT_AT, arrived=RECEIVED_AT
    )


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return held-out predictions with prediction intervals that cover about 90% of actual prices."""
    intervals_df = predict_with_intervals(
        Tables(spark, folder).usable_laptops(), LAPTOP, F.col(LAPTOP_ID)
    )
    return intervals_df.select(
        LAPTOP_ID, PRICE, PREDICTION, "lower_bound", "upper_bound"
    )


def coefficient_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feature's unstandardized coefficient with uncertainty and multicollinearity statistics."""
    return diagnostics.coefficient_statistics(
        Tables(spark, folder).split_laptops().train, LAPTOP
    )


def influential_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most influential training offers by Cook's distance, for manual review."""
    return diagnostics.get_most_influential_rows(
        Tables(spark, folder).split_laptops().train, LAPTOP, LAPTOP_ID
    )
