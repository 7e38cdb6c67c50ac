"""Feature preprocessing: imputation, standardisation and assembly, using training set statistics only."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pricewright.errors import InvalidInput, NotEnoughData
from pricewright.functions.columns import any_of
from pricewright.functions.numbers import fill_missing, is_missing, nan_to_null
from pricewright.functions.sketches import approx_quantile
from pricewright.operators.splitting import IS_TRAIN, Split
from pricewright.schema import require_columns, require_features
from pricewright.support.frames import (
    aggregate_as_rows,
    limit_partitions,
    create_small_dataframe,
)


@dataclass(frozen=True)
class FeatureScale:
    """A feature's fill value, with its mean and sample standard deviation after imputation."""

    name: str
    fill: float
    mean: float
    std: float

    def filled(self) -> Column:
        """Return the feature with missing values replaced by the fill value."""
        return fill_missing(F.col(self.name), self.fill)

    def standardized(self) -> Column:
        """Return the z-score of the imputed feature, or 0 if the feature was constant in training."""
        return (self.filled() - self.mean) / self.std if self.std else F.lit(0.0)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing parameters in feature order. They apply unchanged to test rows, other tables and streams."""

    scales: tuple[FeatureScale, ...]

    @property
    def features(self) -> list[str]:
        return [scale.name for scale in self.scales]

    @property
    def fills(self) -> list[float]:
        return [scale.fill for scale in self.scales]

    def impute(self, df: DataFrame, suffix: str = "_imputed") -> DataFrame:
        """Add an imputed column for each feature. An empty suffix overwrites the originals."""
        return df.withColumns(
            {scale.name + suffix: scale.filled() for scale in self.scales}
        )

    def standardize(self, df: DataFrame, suffix: str = "_z") -> DataFrame:
        """Add an imputed, centred and scaled column for each feature. An empty suffix overwrites the originals."""
        return df.withColumns(
            {scale.name + suffix: scale.standardized() for scale in self.scales}
        )


@dataclass(frozen=True)
class FeatureStats:
    """A feature's training statistics, sufficient to derive its scaling for any fill value without another pass."""

    name: str
    is_integer: bool
    n_known: int
    n_gaps: int
    mean: float | None
    variance: float | None
    low: float | None
    high: float | None

    def mean_fill(self) -> float:
        """Return the mean, truncated for integer features so that the imputed column keeps its type."""
        if not self.n_known:
            raise NotEnoughData(
                f"{self.name} has no training value" if self.n_gaps else "no row trains"
            )
        if not math.isfinite(self.mean):
            raise InvalidInput(f"{self.name} has infinite training values")
        mean = min(max(self.mean, self.low), self.high)
        return math.trunc(mean) if self.is_integer else mean

    def scale(self, fill_value: float) -> FeatureScale:
        """Return the feature's scaling parameters after imputing missing values with ``fill_value``."""
        if not self.n_known:
            return FeatureScale(self.name, fill_value, float(fill_value), 0.0)
        if self.low == self.high and (fill_value == self.low or not self.n_gaps):
            return FeatureScale(self.name, fill_value, self.low, 0.0)
        count = self.n_known + self.n_gaps
        delta = fill_value - self.mean
        missing_rate = self.n_gaps / count
        sum_sq_dev = self.n_known * (self.variance + delta * delta * missing_rate)
        return FeatureScale(
            self.name,
            fill_value,
            self.mean + delta * missing_rate,
            math.sqrt(sum_sq_dev / (count - 1)),
        )


def fit_preparation(train_df: DataFrame, features: Sequence[str]) -> Preparation:
    """Fit mean imputation and standardisation parameters in one pass over the training rows."""
    require_features(features)
    require_columns(train_df, features)

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n_known": F.count(value),
            "n_gaps": F.count_if(value.isNull()),
            "mean": F.avg(value),
            "variance": F.var_pop(value),
            "low": F.min(value),
            "high": F.max(value),
        }

    rows = aggregate_as_rows(
        train_df, [build_aggregates(nan_to_null(F.col(name))) for name in features]
    ).collect()
    summaries = [
        FeatureStats(name, _is_integer(train_df, name), **row.asDict())
        for name, row in zip(features, rows)
    ]
    return Preparation(tuple(stats.scale(stats.mean_fill()) for stats in summaries))


@dataclass(frozen=True)
class ImputationResult:
    """Rows imputed in place, and a report with one row per feature giving its imputed count and fill value."""

    rows: DataFrame
    report: DataFrame


def impute_median(split: Split, features: Sequence[str]) -> ImputationResult:
    """Impute both splits with the approximate training median, an observed value that is robust to outliers."""
    require_features(features)

    def build_aggregates(name: str) -> dict[str, Column]:
        value = F.col(name)
        train_value = F.when(F.col(IS_TRAIN), value)
        return {
            "feature": F.lit(name),
            "n_known": F.count(train_value),
            "n_filled": F.count_if(value.isNull()),
            "fill_value": approx_quantile(train_value, 0.5),
        }

    features_df = split.rows.select(
        IS_TRAIN, *[nan_to_null(F.col(name)).alias(name) for name in features]
    )
    report_df = aggregate_as_rows(
        limit_partitions(features_df), map(build_aggregates, features)
    )
    medians = report_df.collect()
    imputed = {}
    for median in medians:
        if not median.n_known:
            raise NotEnoughData(f"{median.feature} has no training value")
        fill_value = F.lit(median.fill_value).cast(
            split.rows.schema[median.feature].dataType
        )
        imputed[median.feature] = fill_missing(F.col(median.feature), fill_value)
    return ImputationResult(
        split.rows.withColumns(imputed),
        create_small_dataframe(report_df.sparkSession, medians, report_df.schema),
    )


def assemble(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Add the features as one array of doubles, in order. Rows with a missing feature are dropped."""
    require_features(features)
    complete_df = df.filter(~any_of(is_missing(F.col(name)) for name in features))
    return complete_df.withColumn(
        output_col, F.array(*[F.col(name).cast("double") for name in features])
    )


def _is_integer(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, IntegralType)
