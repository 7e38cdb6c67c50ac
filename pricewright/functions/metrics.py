"""Row-level prediction errors and aggregate regression metrics.

The aggregates are ordinary column expressions, so any number can be computed in one pass, grouped or
global, batch or streaming. They ignore rows with a null label and return null for empty input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def both_positive(label: Column, prediction: Column) -> Column:
    """Return whether the label and prediction are both positive, as required for the log error."""
    return (label > 0) & (prediction > 0)


def abs_percent_error(label: Column, prediction: Column) -> Column:
    """Return the absolute error as a percentage of the label, or 0 if the label is zero."""
    return F.when(label != 0, F.abs((label - prediction) / label) * 100).when(
        (label - prediction).isNotNull(), 0.0
    )


def squared_log_error(label: Column, prediction: Column) -> Column:
    """Return the squared difference of ln(1 + x), or null unless both values are positive."""
    difference = F.log1p(label) - F.log1p(prediction)
    return F.when(both_positive(label, prediction), F.pow(difference, 2))


def bias(label: Column, prediction: Column) -> Column:
    """Mean signed error (prediction minus label); positive when the model overpredicts."""
    return F.avg(prediction - label)


def mae(label: Column, prediction: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(label - prediction))


def mse(label: Column, prediction: Column) -> Column:
    """Mean squared error."""
    error = label - prediction
    return F.avg(error * error)


def rmse(label: Column, prediction: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(label, prediction))


def r2(label: Column, prediction: Column) -> Column:
    """Coefficient of determination (R-squared); null if the label is constant."""
    return F.when(
        F.min(label) < F.max(label),
        1 - F.try_divide(mse(label, prediction), F.var_pop(label)),
    )


def mape(label: Column, prediction: Column) -> Column:
    """Mean absolute percentage error. Rows with a zero label still count toward the denominator."""
    return F.avg(abs_percent_error(label, prediction))


def msle(label: Column, prediction: Column) -> Column:
    """Mean squared logarithmic error over the rows where both values are positive."""
    return F.avg(squared_log_error(label, prediction))


METRICS = {"bias": bias, "mae": mae, "rmse": rmse, "r2": r2, "mape": mape, "msle": msle}
STANDARD_METRICS = ("mae", "rmse", "r2", "mape", "msle")


def error_metrics(
    label: Column, prediction: Column, names: Sequence[str] = STANDARD_METRICS
) -> list[Column]:
    """Return the named metrics as aliased aggregate expressions."""
    return [METRICS[name](label, prediction).alias(name) for name in names]
