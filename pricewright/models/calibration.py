"""Isotonic calibration: a monotonic correction of a fitted model's predictions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput, NotEnoughData
from pricewright.functions.columns import constant_array, count_at_most
from pricewright.models.scoring import MODEL_ID, PREDICTION
from pricewright.sources.tables import read_table, write_table
from pricewright.support.frames import collect_bounded, create_small_dataframe
from pricewright.support.shipping import ship_package

CALIBRATED = "calibrated"

# Maximum number of levels (constant segments) collected to the driver. With noisy labels, expect roughly the
# cube root of the row count, plus a few per task.
MAX_LEVELS = 200_000

_LEVEL_COLUMNS = ("low", "high", "total", "weight")


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing piecewise linear curve that is constant beyond its first and last knots."""

    predictions: tuple[float, ...]
    values: tuple[float, ...]

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add a ``calibrated`` column by interpolating the curve at each row's prediction."""
        prediction = F.col(PREDICTION)
        position = F.col("_corners_passed")
        knot_indices = F.greatest(position - 1, F.lit(0)), F.least(
            position, F.lit(len(self.values) - 1)
        )
        (x0, x1), (y0, y1) = (
            [
                F.get(constant_array(coordinates, "double"), index)
                for index in knot_indices
            ]
            for coordinates in (self.predictions, self.values)
        )
        interpolated = F.least(
            y0 + (y1 - y0) * F.try_divide(prediction - x0, x1 - x0), y1
        )
        indexed_df = scored_df.withColumn(
            "_corners_passed", count_at_most(self.predictions, "double", prediction)
        )
        return indexed_df.select(
            *scored_df.columns,
            F.when(prediction.isNotNull(), interpolated).alias(CALIBRATED),
        )

    def save(self, spark: SparkSession, path: str, model_id: int) -> None:
        """Save the curve with its model id for later scoring."""
        schema = f"{MODEL_ID} long, predictions array<double>, values array<double>"
        write_table(
            create_small_dataframe(
                spark, [(model_id, self.predictions, self.values)], schema
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_id: int) -> IsotonicCurve:
        """Load a saved curve. Raises ``InvalidInput`` if it belongs to a different model."""
        stored_model_id, predictions, values = read_table(spark, path).first()
        if stored_model_id != model_id:
            raise InvalidInput(
                f"the curve in {path} belongs to model {stored_model_id}"
            )
        return cls(tuple(predictions), tuple(values))


def fit_isotonic_curve(scored_df: DataFrame, label: str) -> IsotonicCurve:
    """Fit a least squares isotonic regression of label on prediction. Raises ``NotEnoughData`` on empty input.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so each task
    pools its own range partition and the driver only has to pool the remaining levels.
    """
    ship_package(scored_df.sparkSession)
    points_df = scored_df.groupBy(PREDICTION).agg(
        F.sum(label).cast("double"), F.count("*").cast("double")
    )
    levels_df = (
        points_df.select(PREDICTION, *points_df)
        .toDF(*_LEVEL_COLUMNS)
        .repartitionByRange("low")
        .sortWithinPartitions("low")
    )
    pooled_df = levels_df.mapInArrow(
        _pool_partition, ", ".join(f"{name} double" for name in _LEVEL_COLUMNS)
    )
    if not (rows := collect_bounded(pooled_df, MAX_LEVELS, "levels of the curve")):
        raise NotEnoughData("no row is left to calibrate on")
    knots = {
        bound: total / weight
        for *bounds, total, weight in _pool_adjacent_violators(
            np.array(sorted(rows))
        ).tolist()
        for bound in bounds
    }
    return IsotonicCurve(tuple(knots), tuple(knots.values()))


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if pooled_batches := [
        _pool_adjacent_violators(np.column_stack(batch.columns)) for batch in batches
    ]:
        yield pa.record_batch(
            list(_pool_adjacent_violators(np.concatenate(pooled_batches)).T),
            _LEVEL_COLUMNS,
        )


def _pool_adjacent_violators(levels: np.ndarray) -> np.ndarray:
    """Merge sorted rows of ``_LEVEL_COLUMNS`` until their means are strictly increasing.

    Vectorised passes merge whole non-increasing runs as long as each removes at least 10% of the rows.
    A sequential pass merges the rest.
    """
    while True:
        run_starts = np.flatnonzero(
            np.diff(levels[:, 2] / levels[:, 3], prepend=-np.inf) > 0
        )
        if len(run_starts) > 0.9 * len(levels):
            break
        lows = levels[run_starts, 0]
        highs = np.maximum.reduceat(levels[:, 1], run_starts)
        levels = np.column_stack(
            (lows, highs, np.add.reduceat(levels[:, 2:], run_starts))
        )

    stack: list[tuple[float, float, float, float]] = []
    for low, high, total, weight in levels.tolist():
        while stack and stack[-1][2] / stack[-1][3] >= total / weight:
            low, _, prev_total, prev_weight = stack.pop()
            total = total + prev_total
            weight = weight + prev_weight
        stack.append((low, high, total, weight))
    return np.array(stack)
