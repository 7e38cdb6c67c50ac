"""Queries that preprocess typed records for training: cleaning, splitting, imputation and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.models.training import check_training_readiness, stage_typed_records
from pricewright.operators.cleaning import (
    filter_finite_rows,
    filter_labelled_rows,
    require_non_empty,
    filter_usable_rows,
)
from pricewright.operators.features import assemble, fit_preparation, impute_median
from pricewright.operators.splitting import (
    BUCKET,
    IS_TRAIN,
    Split,
    keyed_split,
    random_split,
)
from pricewright.plans.tables import LAPTOP_ID, PRICE, RECORD_ID, Tables
from pricewright.schema import LAPTOP
from pricewright.sources.tables import write_table
from pricewright.support.folders import new_work_folder

_IMPUTED = [f"{name}_imputed" for name in LAPTOP.features]
_STANDARDIZED = [f"{name}_z" for name in LAPTOP.features]


def drop_missing_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return priced offers with only the columns needed for training. Raise an error if there are none."""
    priced_df = filter_labelled_rows(Tables(spark, folder).laptops(), PRICE).select(
        LAPTOP_ID, *LAPTOP.numbers
    )
    return require_non_empty(priced_df, "no offer has a price")


def split_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each priced offer's hash bucket and 80/20 split assignment, both stable as the table grows."""
    split = keyed_split(
        filter_labelled_rows(Tables(spark, folder).laptops(), PRICE), F.col(LAPTOP_ID)
    )
    return split.rows.select(LAPTOP_ID, BUCKET, IS_TRAIN)


def split_at_random(spark: SparkSession, folder: str) -> DataFrame:
    """Return each priced offer's assignment in a seeded random split of about 80/20, which needs no key."""
    return random_split(
        filter_labelled_rows(Tables(spark, folder).laptops(), PRICE).select(LAPTOP_ID)
    ).rows


def training_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the record count after each preprocessing step and whether enough records remain to train."""
    return check_training_readiness(
        Tables(spark, folder).split_history_records(), LAPTOP
    )


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing features for all usable offers, using means from the training set only."""
    split = Tables(spark, folder).split_laptops()
    return (
        fit_preparation(split.train, LAPTOP.features)
        .impute(split.rows)
        .select(LAPTOP_ID, IS_TRAIN, *_IMPUTED)
    )


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write the offers imputed with approximate training-set medians, and return each feature's median and counts."""
    imputation = impute_median(Tables(spark, folder).split_laptops(), LAPTOP.features)
    write_table(
        imputation.rows.select(LAPTOP_ID, IS_TRAIN, *LAPTOP.names),
        new_work_folder(spark, "median-filled"),
    )
    return imputation.report


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble a feature array for each offer that has no missing features."""
    return assemble(Tables(spark, folder).laptops(), LAPTOP.features).select(
        LAPTOP_ID, "features"
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the offers whose features are all finite, using statistics from the training set only."""
    split = keyed_split(
        filter_finite_rows(Tables(spark, folder).laptops(), LAPTOP.features),
        F.col(LAPTOP_ID),
    )
    preprocessor = fit_preparation(split.train, LAPTOP.features)
    return preprocessor.standardize(split.rows).select(
        LAPTOP_ID, IS_TRAIN, *_STANDARDIZED
    )


def prepare_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cast, clean, split, impute and standardize the raw training records for use with any estimator."""
    typed_df = stage_typed_records(
        Tables(spark, folder).split_history_records(), LAPTOP, RECORD_ID
    )
    split = Split(filter_usable_rows(typed_df, LAPTOP))
    preprocessor = fit_preparation(split.train, LAPTOP.features)
    return preprocessor.standardize(split.rows).select(
        RECORD_ID, IS_TRAIN, *_STANDARDIZED, PRICE
    )
