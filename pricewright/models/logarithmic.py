"""Log-linear regression, which penalises the same relative error equally at every price."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.models.least_squares import fit_moments
from pricewright.models.linear import LinearModel
from pricewright.models.scoring import PREDICTION, predict
from pricewright.operators.moments import compute_moments
from pricewright.schema import RecordSchema


@dataclass(frozen=True)
class LogModel:
    """A linear model of ln(1 + label) and its training row count."""

    exponent: LinearModel
    n_train: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column on the original label scale, without correcting for retransformation bias."""
        return predict(df, self.exponent).withColumn(PREDICTION, F.expm1(PREDICTION))


def fit_logarithmic(train: DataFrame, schema: RecordSchema) -> LogModel:
    """Fit least squares on ln(1 + label). Only rows with a positive label are used, including for imputation."""
    positive_df = train.filter(F.col(schema.label) > 0)
    moments = compute_moments(
        positive_df.withColumn(schema.label, F.log1p(schema.label)), schema
    )
    return LogModel(fit_moments(moments), moments.count)
