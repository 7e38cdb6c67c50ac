"""A fitted linear model and its prediction expression.

A prediction is ``intercept + sum(coef * (x - mean) / std)``. Missing values are imputed with the feature's
fill value, and zero-variance features contribute nothing. The formula is a single column expression, so
scoring needs no vector assembly, UDF or shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.functions.numbers import fill_missing
from pricewright.operators.features import FeatureScale, Preparation
from pricewright.schema import require_features

INTERCEPT = "intercept"
FEATURE_PARAMETERS = ("fill", "mean", "std", "coef")


@dataclass(frozen=True)
class LinearModel:
    """Preprocessing parameters, coefficients for the standardised features, and an intercept."""

    preparation: Preparation
    coefs: tuple[float, ...]
    intercept: float

    @property
    def features(self) -> list[str]:
        return self.preparation.features

    @property
    def terms(self) -> list[tuple[FeatureScale, float]]:
        """The (scale, coefficient) pair for each feature."""
        return list(zip(self.preparation.scales, self.coefs, strict=True))

    @property
    def unit_coefs(self) -> list[float]:
        """The coefficients on the original feature scale."""
        return [coef / scale.std if scale.std else 0.0 for scale, coef in self.terms]

    @property
    def unit_intercept(self) -> float:
        """The intercept on the original feature scale, for use with ``unit_coefs``."""
        return self.intercept - sum(
            coef * scale.mean
            for coef, scale in zip(self.unit_coefs, self.preparation.scales)
        )

    def effects(self) -> dict[str, Column]:
        """Return each feature's contribution to the prediction as a column expression."""
        return {
            scale.name: (
                coef * (scale.filled() - scale.mean) / scale.std
                if scale.std
                else F.lit(0.0)
            )
            for scale, coef in self.terms
        }

    def prediction(self) -> Column:
        """Build the prediction expression over the feature columns."""
        return sum(self.effects().values(), F.lit(self.intercept))

    def parameters(self) -> dict[str, float]:
        """Return all fitted parameters, keyed by ``parameter_names``."""
        values = [
            value
            for scale, coef in self.terms
            for value in (scale.fill, scale.mean, scale.std, coef)
        ]
        return dict(zip(parameter_names(self.features), [self.intercept, *values]))

    @classmethod
    def from_parameters(cls, parameters: Mapping[str, float]) -> LinearModel:
        """Rebuild a model from the output of ``parameters``. The ``_coef`` keys define the features and their order."""
        features = [
            name.removesuffix("_coef") for name in parameters if name.endswith("_coef")
        ]
        require_features(features)
        missing_params = [
            name for name in parameter_names(features) if parameters.get(name) is None
        ]
        if missing_params:
            raise InvalidInput(f"the model lacks {missing_params}")
        scales = [
            FeatureScale(
                name,
                parameters[f"{name}_fill"],
                parameters[f"{name}_mean"],
                parameters[f"{name}_std"],
            )
            for name in features
        ]
        coefs = [parameters[f"{name}_coef"] for name in features]
        return cls(Preparation(tuple(scales)), tuple(coefs), parameters[INTERCEPT])


def parameter_names(features: Sequence[str]) -> list[str]:
    """Return ``intercept``, followed by ``<feature>_fill``, ``_mean``, ``_std`` and ``_coef`` for each feature."""
    return [
        INTERCEPT,
        *(f"{name}_{suffix}" for name in features for suffix in FEATURE_PARAMETERS),
    ]


def prediction_from_columns(features: Sequence[str]) -> Column:
    """Build the prediction expression from joined parameter columns. It is null for rows with no matching model."""
    prediction = F.col(INTERCEPT)
    for name in features:
        fill, mean, std, coef = (
            F.col(f"{name}_{suffix}") for suffix in FEATURE_PARAMETERS
        )
        prediction += F.when(
            std != 0, coef * (fill_missing(F.col(name), fill) - mean) / std
        ).otherwise(0.0)
    return prediction
