"""Queries that fit the linear price model and its variants. Offers are split 80/20 by ID unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.evaluation.reports import error_report
from pricewright.functions.numbers import is_missing
from pricewright.jobs import compare_with_challenger, score_table, train_and_save
from pricewright.models import least_squares, robust
from pricewright.models.forest import fit_forest
from pricewright.models.grouped import fit_group_intercepts, fit_per_group
from pricewright.models.least_squares import describe_model, fit_linear
from pricewright.models.logarithmic import fit_logarithmic
from pricewright.models.scoring import (
    MODEL_ID,
    PREDICTION,
    count_missing_features,
    predict,
)
from pricewright.models.training import staged_training, train_and_evaluate
from pricewright.operators.cleaning import has_no_infinite_feature, filter_usable_rows
from pricewright.operators.splitting import random_split
from pricewright.plans.tables import BRAND, LAPTOP_ID, PRICE, Tables
from pricewright.schema import LAPTOP
from pricewright.sources.tables import read_table, write_table
from pricewright.support.folders import new_work_folder
from pricewright.support.frames import create_small_dataframe


def train_and_evaluate_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job on the raw CSV files and return record counts and five test-set error metrics."""
    return train_and_evaluate(Tables(spark, folder).split_csv_records(), LAPTOP).report


def train_and_evaluate_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job with a seeded random split. Duplicate records can leak between train and test."""
    return train_and_evaluate(
        random_split(Tables(spark, folder).csv_records()), LAPTOP
    ).report


def train_save_and_batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the raw records and save the model, then batch-score all offers into a table using the saved model."""
    tables = Tables(spark, folder)
    work_dir = new_work_folder(spark, "batch-scoring")
    models_path = f"{work_dir}/models"
    predictions_path = f"{work_dir}/predictions"
    train_and_save(tables.split_history_records(), LAPTOP, models_path)
    write_table(
        score_table(tables.laptops(), models_path, keep=[LAPTOP_ID, PRICE]),
        predictions_path,
    )
    return read_table(spark, predictions_path).drop(MODEL_ID)


def challenge_newest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest stored model with a retrained challenger on the same held-out records."""
    tables = Tables(spark, folder)
    with staged_training(tables.split_history_records(), LAPTOP) as training:
        return compare_with_challenger(training, LAPTOP, tables.path("price_models"))


def fit_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear model and return its imputation values, means, standard deviations, coefficients and intercept."""
    return describe_model(
        spark, fit_linear(Tables(spark, folder).split_laptops().train, LAPTOP)
    )


def predict_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training set and return the actual and predicted price of each test offer."""
    split = Tables(spark, folder).split_laptops()
    return predict(split.test, fit_linear(split.train, LAPTOP)).select(
        LAPTOP_ID, PRICE, PREDICTION
    )


def estimate_missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on all usable priced offers and return each unpriced offer's prediction and imputed feature count."""
    laptops_df = Tables(spark, folder).laptops()
    model = fit_linear(filter_usable_rows(laptops_df, LAPTOP), LAPTOP)
    unpriced_df = laptops_df.filter(
        is_missing(F.col(PRICE)) & has_no_infinite_feature(LAPTOP)
    )
    return predict(unpriced_df, model).select(
        LAPTOP_ID,
        BRAND,
        PREDICTION,
        count_missing_features(LAPTOP.features).alias("n_filled"),
    )


def fit_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with per-brand models. Brands with under 50 training offers fall back to the global model."""
    split = Tables(spark, folder).split_laptops()
    return (
        fit_per_group(split.train, LAPTOP, BRAND)
        .predict(split.test)
        .select(LAPTOP_ID, "own_model", PREDICTION)
    )


def fit_with_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with one model that has an intercept for each brand with at least 50 training offers."""
    split = Tables(spark, folder).split_laptops()
    return (
        fit_group_intercepts(split.train, LAPTOP, BRAND)
        .predict(split.test)
        .select(LAPTOP_ID, PRICE, PREDICTION)
    )


def fit_log_price(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a log-price model and return the five test-set metrics on the original price scale."""
    split = Tables(spark, folder).split_laptops()
    model = fit_logarithmic(split.train, LAPTOP)
    report_df = error_report(model.predict(split.test), PRICE).withColumnRenamed(
        "n_rows", "n_test"
    )
    return report_df.select(F.lit(model.n_train).cast("long").alias("n_train"), "*")


def fit_tree_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with a random forest, a non-linear alternative to the linear model."""
    split = Tables(spark, folder).split_laptops()
    return (
        fit_forest(split.train, LAPTOP)
        .predict(split.test)
        .select(LAPTOP_ID, PRICE, PREDICTION)
    )


def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standardized coefficients of a lasso model. The L1 penalty shrinks weak ones to exactly 0."""
    model = least_squares.fit_lasso(Tables(spark, folder).split_laptops().train, LAPTOP)
    return describe_model(spark, model).select("term", "coef")


def fit_huber(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standardized coefficients, intercept and error scale of a Huber fit, robust to price outliers."""
    fit = robust.fit_huber(Tables(spark, folder).split_laptops().train, LAPTOP)
    terms_df = describe_model(spark, fit.model).select("term", "coef")
    return terms_df.union(
        create_small_dataframe(spark, [("scale", fit.scale)], terms_df.schema)
    )


def refit_trimming_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, drop training offers whose absolute residual exceeds 3 * RMSE, and refit. Return one row per fit."""
    split = Tables(spark, folder).split_laptops()
    return robust.build_trimming_report(
        robust.fit_trimmed(split.train, LAPTOP), split.test, PRICE
    )
