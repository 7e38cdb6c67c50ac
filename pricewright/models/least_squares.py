"""Linear regression solvers. Spark aggregates the rows into moments, leaving one equation per feature to solve."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pricewright.errors import NotConverged
from pricewright.models.linear import INTERCEPT, LinearModel
from pricewright.operators.features import Preparation
from pricewright.operators.moments import Moments, compute_moments
from pricewright.schema import RecordSchema
from pricewright.support.frames import create_small_dataframe

# A sum can accumulate one rounding error per term. No task sums more than a few million rows sequentially,
# and the solver itself contributes a few dozen rounding errors.
FEWEST_ROUNDINGS, MOST_ROUNDINGS = 64, 1 << 21

# Errors below this fraction of their terms' magnitude are treated as floating-point noise in a perfect fit.
ROUNDING_NOISE = 1e-7

LASSO_TOLERANCE = 1e-12
MAX_LASSO_SWEEPS = 100_000


@dataclass(frozen=True, eq=False)
class NormalEquations:
    """Normal equations for centred, standardised features: ``gram`` is X'X and ``cross`` is X'y.

    ``raw_scatter`` is the largest sum of products before centring, which determines the scale of rounding errors.
    """

    preparation: Preparation
    count: int
    label_mean: float
    label_std: float
    gram: np.ndarray
    cross: np.ndarray
    raw_scatter: float

    @classmethod
    def of(
        cls, moments: Moments, fill_values: Sequence[float] | None = None
    ) -> NormalEquations:
        """Build the equations from moments, imputing missing values (with the mean by default) and standardising."""
        *feature_stats, label_stats = [
            moments.known_values(name) for name in moments.schema.numbers
        ]
        fill_values = fill_values or [stats.mean_fill() for stats in feature_stats]
        preparation = Preparation(
            tuple(stats.scale(fill) for stats, fill in zip(feature_stats, fill_values))
        )
        label_scale = label_stats.scale(label_stats.mean)
        gram, cross = standardized_scatter(moments.filled(fill_values)[1], preparation)
        cross *= label_scale.std > 0
        scale_origins = zip(preparation.scales, moments.origin)
        max_squared_shift = max(
            (
                ((scale.mean - origin) / scale.std) ** 2
                for scale, origin in scale_origins
                if scale.std
            ),
            default=0,
        )
        raw_scatter = moments.count * (1 + max_squared_shift)
        return cls(
            preparation,
            moments.count,
            label_scale.mean,
            label_scale.std,
            gram,
            cross,
            raw_scatter,
        )

    def whitening(self, gram: np.ndarray | None = None) -> np.ndarray:
        """Return a whitening matrix W such that W @ W.T is the pseudoinverse of the Gram matrix.

        W has one column per independent direction. A linear combination of features is treated as collinear
        only if rounding error could account for all of its variance.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.gram if gram is None else gram)
        tolerance = np.finfo(float).eps * np.clip(
            self.count, FEWEST_ROUNDINGS, MOST_ROUNDINGS
        )
        is_independent = eigenvalues > tolerance * eigenvalues.max(
            initial=self.raw_scatter
        )
        return eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])

    def least_squares(
        self, penalty: float = 0.0, only: Collection[str] | None = None
    ) -> LinearModel:
        """Minimise the mean squared error plus ``penalty`` times the sum of squared coefficients (ridge).

        Constant features and features not in ``only`` get a coefficient of 0. Collinear features share their weight.
        """
        scales = self.preparation.scales
        active = np.flatnonzero(
            [scale.std > 0 and (only is None or scale.name in only) for scale in scales]
        )
        whitening = self.whitening(
            self.gram[np.ix_(active, active)]
            + penalty * self.count * np.eye(len(active))
        )
        coefs = np.zeros(len(scales))
        coefs[active] = whitening @ whitening.T @ self.cross[active]
        return self._model(coefs)

    def lasso(self, alpha: float, max_sweeps: int = MAX_LASSO_SWEEPS) -> LinearModel:
        """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the coefficients.

        Coordinate descent (Friedman, Hastie and Tibshirani, 2010) gives weak features a coefficient of exactly 0.
        Raises ``NotConverged`` if the coefficients have not converged after ``max_sweeps``.
        """
        coefs = np.zeros(len(self.cross))
        threshold = alpha * self.count
        for _ in range(max_sweeps):
            prev_coefs = coefs.copy()
            for index in np.flatnonzero(self.gram.diagonal()):
                residual_cross = (
                    self.cross[index]
                    - self.gram[index] @ coefs
                    + self.gram[index, index] * coefs[index]
                )
                coefs[index] = (
                    residual_cross - np.clip(residual_cross, -threshold, threshold)
                ) / self.gram[index, index]
            if np.abs(coefs - prev_coefs).max() <= LASSO_TOLERANCE * self.label_std:
                return self._model(coefs)
        raise NotConverged(f"the lasso has not settled after {max_sweeps} sweeps")

    def _model(self, coefs: np.ndarray) -> LinearModel:
        return LinearModel(self.preparation, tuple(coefs.tolist()), self.label_mean)


def standardized_scatter(
    scatter: np.ndarray, preparation: Preparation
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the scatter matrix of the features and label into standardised ``gram`` and ``cross``."""
    inverse_stds = np.array(
        [1 / scale.std if scale.std else 0.0 for scale in preparation.scales]
    )
    return (
        scatter[:-1, :-1] * np.outer(inverse_stds, inverse_stds),
        scatter[:-1, -1] * inverse_stds,
    )


def can_fit(moments: Moments) -> bool:
    """Return whether every feature has at least one non-missing value to impute from."""
    return all(moments.known_values(name).n_known for name in moments.schema.features)


def fit_moments(
    moments: Moments, fill_values: Sequence[float] | None = None
) -> LinearModel:
    """Fit ordinary least squares with an intercept from precomputed moments."""
    return NormalEquations.of(moments, fill_values).least_squares()


def fit_linear(train: DataFrame, schema: RecordSchema) -> LinearModel:
    """Fit imputation, scaling and least squares coefficients on usable rows in a single pass.

    Raises ``NotEnoughData`` if there are no rows or all values of a feature are missing.
    """
    return fit_moments(compute_moments(train, schema))


def fit_lasso(
    train: DataFrame, schema: RecordSchema, strength: float = 0.05
) -> LinearModel:
    """Fit a lasso model. ``strength`` is scaled by the label's standard deviation, so it is unit-independent."""
    equations = NormalEquations.of(compute_moments(train, schema))
    return equations.lasso(strength * equations.label_std)


def compute_rmse(moments: Moments, model: LinearModel) -> float | None:
    """Compute the model's root mean squared error from moments. Returns None if there are no rows."""
    if not moments.count:
        return None
    means, scatter = moments.filled(model.preparation.fills)
    residual_weights = np.array([*model.unit_coefs, -1.0])
    mse = (
        residual_weights @ scatter @ residual_weights / moments.count
        + (model.unit_intercept + residual_weights @ means) ** 2
    )
    term_magnitudes = np.abs(residual_weights) * np.sqrt(
        np.abs(scatter.diagonal()) / moments.count + (means - moments.origin) ** 2
    )
    return (
        math.sqrt(mse) if mse > (ROUNDING_NOISE * term_magnitudes.sum()) ** 2 else 0.0
    )


def describe_model(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the fitted parameters, with one row per feature and one for the intercept."""
    rows = [
        (scale.name, float(scale.fill), scale.mean, scale.std, coef)
        for scale, coef in model.terms
    ]
    rows.append((INTERCEPT, None, None, None, model.intercept))
    return create_small_dataframe(
        spark,
        rows,
        "term string, fill_value double, mean_value double, std_value double, coef double",
    )
