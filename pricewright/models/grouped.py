"""Linear models grouped by a categorical key, such as brand: one model or one intercept per group.

High-cardinality and skewed keys are supported. Training rows are aggregated into moments map-side, so a
group's rows are never shuffled to a single task, and the per-group parameters stay in a DataFrame.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pricewright.functions.columns import weighted_sum
from pricewright.models.least_squares import (
    NormalEquations,
    fit_moments,
    standardized_scatter,
)
from pricewright.models.linear import (
    LinearModel,
    parameter_names,
    prediction_from_columns,
)
from pricewright.models.scoring import PREDICTION
from pricewright.operators.moments import (
    MOMENT_COLUMNS,
    Moments,
    MomentTable,
    build_moment_table,
)
from pricewright.schema import RecordSchema
from pricewright.support.folders import materialize
from pricewright.support.joins import join_lookup
from pricewright.support.shipping import ship_package

MIN_GROUP_ROWS = 50
N_TRAIN = "n_train"
OFFSET = "offset"


@dataclass(frozen=True)
class GroupModels:
    """A parameter table with one row per group with enough training data, and the overall model as a fallback."""

    key: str
    parameters: DataFrame
    overall: LinearModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and an ``own_model`` flag that is true where a group-specific model was used."""
        has_group_model = F.col(N_TRAIN).isNotNull()
        group_prediction = prediction_from_columns(self.overall.features)
        prediction = F.when(has_group_model, group_prediction).otherwise(
            self.overall.prediction()
        )
        joined_df = join_lookup(df, self.parameters, self.key, weight=N_TRAIN)
        return joined_df.select(
            *df.columns,
            has_group_model.alias("own_model"),
            prediction.alias(PREDICTION),
        )


def fit_per_group(
    train: DataFrame, schema: RecordSchema, key: str, min_rows: int = MIN_GROUP_ROWS
) -> GroupModels:
    """Fit an overall model and one per non-null key with at least ``min_rows`` rows, using the overall fill values."""
    moment_table = build_moment_table(train, schema, key)
    overall_model = fit_moments(moment_table.overall)
    fill_values = overall_model.preparation.fills
    param_names = parameter_names(schema.features)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moment_rows = zip(*(batch[name].to_pylist() for name in MOMENT_COLUMNS))
            fits = [
                fit_moments(Moments.from_row(schema, row), fill_values).parameters()
                for row in moment_rows
            ]
            parameters = {
                name: pa.array([float(fit[name]) for fit in fits], pa.float64())
                for name in param_names
            }
            yield pa.record_batch(
                {key: batch[key], N_TRAIN: batch[N_TRAIN], **parameters}
            )

    ship_package(train.sparkSession)
    groups_df = moment_table.rows.withColumn(N_TRAIN, moment_table.count).filter(
        F.col(key).isNotNull() & (moment_table.count >= min_rows)
    )
    output_schema = StructType(
        [
            *groups_df.select(key, N_TRAIN).schema,
            *[StructField(name, DoubleType()) for name in param_names],
        ]
    )
    return GroupModels(
        key,
        materialize(groups_df.mapInArrow(fit_partition, output_schema), "group-models"),
        overall_model,
    )


@dataclass(frozen=True)
class GroupIntercepts:
    """A shared linear model, an intercept offset per group with enough training data, and a fallback offset."""

    key: str
    shared: LinearModel
    offsets: DataFrame
    other_offset: float | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unmatched keys get null if the training data had no null or rare keys."""
        offset = F.coalesce(F.col(OFFSET), F.lit(self.other_offset))
        joined_df = join_lookup(df, self.offsets, self.key, weight=N_TRAIN)
        return joined_df.select(
            *df.columns, (self.shared.prediction() + offset).alias(PREDICTION)
        )


def fit_group_intercepts(
    train: DataFrame, schema: RecordSchema, key: str, min_rows: int = MIN_GROUP_ROWS
) -> GroupIntercepts:
    """Fit least squares with shared coefficients and one intercept per group (fixed effects).

    Null and rare keys are pooled into one group. The coefficients are estimated from the within-group
    scatter, which is the total minus the between-group scatter (the Frisch-Waugh-Lovell theorem). Unlike
    with one-hot encoding, the normal equations do not grow with the number of groups.
    """
    moment_table = build_moment_table(train, schema, key)
    equations = NormalEquations.of(moment_table.overall)
    group_means_df = _compute_group_means(
        moment_table, equations.preparation.fills, key, min_rows
    )

    means = [F.col(name) for name in schema.numbers]
    between_scatter_expr = F.array(
        *[F.array(*[F.sum(F.col(N_TRAIN) * a * b) for b in means]) for a in means]
    )
    other_means_expr = F.max(F.when(F.col(key).isNull(), F.array(*means)))
    between_scatter, other_means = group_means_df.agg(
        between_scatter_expr, other_means_expr
    ).first()
    gram, cross = standardized_scatter(np.array(between_scatter), equations.preparation)
    shared_model = dataclasses.replace(
        equations, gram=equations.gram - gram, cross=equations.cross - cross
    ).least_squares()

    # A group's offset is its mean residual under the shared model.
    residual_weights = [*(-coef for coef in shared_model.unit_coefs), 1.0]
    offset = weighted_sum(schema.numbers, residual_weights).alias(OFFSET)
    offsets_df = group_means_df.filter(F.col(key).isNotNull()).select(
        key, N_TRAIN, offset
    )
    return GroupIntercepts(
        key,
        shared_model,
        offsets_df,
        None if other_means is None else float(np.dot(other_means, residual_weights)),
    )


def _compute_group_means(
    moment_table: MomentTable, fill_values: Sequence[float], key: str, min_rows: int
) -> DataFrame:
    """Return each group's row count and means, centred on the overall means. Rare keys are mapped to null."""
    group_key = F.when(moment_table.count >= min_rows, F.col(key)).alias(key)
    means = [
        (F.sum(centred_sum) / F.sum(moment_table.count)).alias(name)
        for name, centred_sum in moment_table.centred_sums(fill_values).items()
    ]
    return moment_table.rows.groupBy(group_key).agg(
        F.sum(moment_table.count).alias(N_TRAIN), *means
    )
