"""A random forest fitted on the residuals of a linear model."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.models.least_squares import fit_moments, compute_rmse
from pricewright.models.linear import LinearModel
from pricewright.models.scoring import PREDICTION
from pricewright.operators.moments import compute_moments
from pricewright.operators.splitting import SEED
from pricewright.schema import RecordSchema, require_columns
from pricewright.support.frames import for_many_passes

_INPUTS = "_inputs"
_CORRECTION = "_correction"


@dataclass(frozen=True)
class ResidualForest:
    """A linear model plus a random forest that predicts its residuals.

    Trees alone do worse than a linear model on linear relationships and when extrapolating beyond the
    training range. With a linear baseline, they only have to learn nonlinearities and interactions.
    """

    line: LinearModel
    trees: RandomForestRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        require_columns(df, self.line.features)
        scored_df = self.trees.transform(
            df.withColumn(_INPUTS, _build_forest_inputs(self.line))
        )
        return scored_df.select(
            *df.columns, (self.line.prediction() + F.col(_CORRECTION)).alias(PREDICTION)
        )


def fit_forest(
    train: DataFrame,
    schema: RecordSchema,
    n_trees: int = 8,
    max_depth: int = 5,
    min_leaf_rows: int = 50,
    seed: int = SEED,
    error_limit: float | None = 3.0,
) -> ResidualForest:
    """Fit a linear model, then an MLlib random forest on its residuals.

    Residuals are clipped at ``error_limit`` times the linear model's RMSE so that a mistyped label cannot
    dominate its leaf. Pass None to disable clipping.
    """
    estimator = RandomForestRegressor(
        featuresCol=_INPUTS,
        labelCol=schema.label,
        predictionCol=_CORRECTION,
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    with for_many_passes(train.select(*schema.numbers)) as numeric_df:
        moments = compute_moments(numeric_df, schema)
        linear_model = fit_moments(moments)
        limit = F.lit(
            math.inf
            if error_limit is None
            else error_limit * compute_rmse(moments, linear_model)
        )
        residual = F.greatest(
            -limit, F.least(F.col(schema.label) - linear_model.prediction(), limit)
        )
        return ResidualForest(
            linear_model,
            estimator.fit(
                numeric_df.select(
                    _build_forest_inputs(linear_model).alias(_INPUTS),
                    residual.alias(schema.label),
                )
            ),
        )


def _build_forest_inputs(linear_model: LinearModel) -> Column:
    """Assemble the imputed features and the linear prediction into a feature vector."""
    return array_to_vector(
        F.array(
            *[scale.filled() for scale in linear_model.preparation.scales],
            linear_model.prediction(),
        )
    )
