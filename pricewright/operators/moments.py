"""Sufficient statistics for least squares, computed in one pass as sums of products.

Each row is represented as the vector

    (1, features with missing values as 0, label, one 0/1 missing indicator per feature)

and Spark sums all pairwise products of its entries. An imputed feature is ``value + fill * indicator``,
so the sums give the covariances for *any* fill values. Imputation, scaling and fitting therefore share a
single scan. The sums are additive across disjoint sets, so cross-validation folds, learning curves and
streaming training only need to add them up. Their size depends only on the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import median_low

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.functions.numbers import nan_to_null
from pricewright.operators.features import FeatureStats
from pricewright.schema import RecordSchema, require_columns
from pricewright.support.folders import materialize
from pricewright.support.frames import collect_bounded

MOMENT_COLUMNS = ("origin", "products", "low", "high")
MOMENT_SCHEMA = ", ".join(f"{name} array<double>" for name in MOMENT_COLUMNS)

# Maximum number of groups that ``compute_moments_by_key`` collects to the driver.
# Use ``build_moment_table`` for keys of unbounded cardinality.
MAX_GROUPS = 20_000

# Sums of squares lose precision when a column's mean is many standard deviations from their origin.
# The origin is estimated from the first few rows. If it proves too far off, the moments are recomputed.
ORIGIN_SAMPLE_ROWS = 101
MAX_DEVIATIONS_FROM_ORIGIN = 100


@dataclass(frozen=True, eq=False)
class Moments:
    """Sums of products about ``origin`` for a set of rows, with the min and max of each feature and the label."""

    schema: RecordSchema
    origin: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, schema: RecordSchema) -> Moments:
        """Return the moments of an empty dataset."""
        n_cols = len(schema.numbers)
        nan_bounds = np.full(n_cols, np.nan)
        return cls(
            schema,
            np.zeros(n_cols),
            np.zeros((2 * n_cols, 2 * n_cols)),
            nan_bounds,
            nan_bounds,
        )

    @classmethod
    def from_row(cls, schema: RecordSchema, row: Iterable[Sequence[float]]) -> Moments:
        """Deserialise moments from a row of ``MOMENT_COLUMNS`` values."""
        origin, upper_triangle, low, high = (
            np.array(values, dtype=float) for values in row
        )
        if not np.isfinite(upper_triangle).all():
            raise InvalidInput(
                "rows to learn from need a finite label and no infinite feature"
            )
        products = np.zeros((2 * len(origin), 2 * len(origin)))
        products[np.triu_indices_from(products)] = upper_triangle
        return cls(schema, origin, products + np.triu(products, 1).T, low, high)

    def to_row(self) -> list[list[float]]:
        """Serialise the moments to a row of ``MOMENT_COLUMNS`` values."""
        upper_triangle = self.products[np.triu_indices_from(self.products)]
        return [
            values.tolist()
            for values in (self.origin, upper_triangle, self.low, self.high)
        ]

    @property
    def count(self) -> int:
        return int(self.products[0, 0])

    def __add__(self, other: Moments) -> Moments:
        if not self.count:
            return other
        products = self.products + other._products_about(self.origin)
        return Moments(
            self.schema,
            self.origin,
            products,
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
        )

    def known_values(self, name: str) -> FeatureStats:
        """Return summary statistics for one feature or the label."""
        index = self.schema.numbers.index(name)
        value_idx = 1 + index
        indicator_idx = 1 + len(self.origin) + index
        n_missing = (
            0 if name == self.schema.label else int(self.products[0, indicator_idx])
        )
        n_known = self.count - n_missing
        offset, mean_square = self.products[value_idx, [0, value_idx]] / max(n_known, 1)
        stats = (
            self.origin[index] + offset,
            max(mean_square - offset**2, 0),
            self.low[index],
            self.high[index],
        )
        return FeatureStats(
            name, self.schema.is_integer(name), n_known, n_missing, *map(float, stats)
        )

    def filled(self, fill_values: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and centred sums of products of the features and label, imputed with ``fill_values``."""
        n_cols = len(self.origin)
        impute_matrix = np.eye(1 + n_cols, 2 * n_cols)
        impute_matrix[1:n_cols, 1 + n_cols :] = np.diag(
            np.array(fill_values) - self.origin[:-1]
        )
        products = impute_matrix @ self.products @ impute_matrix.T
        sums = products[0, 1:]
        return (
            self.origin + sums / self.count,
            products[1:, 1:] - np.outer(sums, sums) / self.count,
        )

    def better_origin(self) -> list[float] | None:
        """Return the column means if the moments should be recomputed about them to preserve precision, else None."""
        column_stats = [self.known_values(name) for name in self.schema.numbers]
        if not any(
            stats.low < stats.high
            and (stats.mean - origin) ** 2
            > MAX_DEVIATIONS_FROM_ORIGIN**2 * stats.variance
            for stats, origin in zip(column_stats, self.origin)
        ):
            return None
        return [
            float(stats.mean_fill()) if stats.n_known else 0.0 for stats in column_stats
        ]

    def _products_about(self, origin: np.ndarray) -> np.ndarray:
        n_cols, delta = len(origin), self.origin - origin
        shift_matrix = np.eye(2 * n_cols)
        shift_matrix[1 : 1 + n_cols, 0] = delta
        shift_matrix[1:n_cols, 1 + n_cols :] = -np.diag(delta[:-1])
        return shift_matrix @ self.products @ shift_matrix.T


def merge_moments(partials: Iterable[Moments], schema: RecordSchema) -> Moments:
    """Merge the moments of disjoint sets of rows."""
    return sum(partials, Moments.empty(schema))


def compute_moments(
    df: DataFrame,
    schema: RecordSchema,
    like: Moments | None = None,
    has_gaps: bool = True,
) -> Moments:
    """Compute the moments of all rows.

    Pass ``like`` to reuse the origin of a similar dataset. For data known to have no missing values,
    ``has_gaps=False`` skips more than half of the sums.
    """
    return compute_moments_by_key(df, schema, like=like, has_gaps=has_gaps)[()]


def compute_moments_by_key(
    df: DataFrame,
    schema: RecordSchema,
    *keys: str,
    like: Moments | None = None,
    has_gaps: bool = True,
) -> dict[tuple, Moments]:
    """Compute the moments for each value of a low-cardinality key, such as a fold or a week."""
    require_columns(df, [*keys, *schema.numbers])

    def compute_with_origin(origin: Sequence[float]) -> dict[tuple, Moments]:
        groups = collect_bounded(
            _sum_products(df, schema, keys, origin, has_gaps),
            MAX_GROUPS,
            f"values of {keys}",
        )
        return {
            group[: len(keys)]: Moments.from_row(schema, group[len(keys) :])
            for group in groups
        }

    moments_by_key = compute_with_origin(
        like.origin.tolist() if like and like.count else _estimate_origin(df, schema)
    )
    origin = merge_moments(moments_by_key.values(), schema).better_origin()
    return compute_with_origin(origin) if origin else moments_by_key


@dataclass(frozen=True)
class MomentTable:
    """A materialized table with one row of ``MOMENT_COLUMNS`` per key, and the overall moments."""

    rows: DataFrame
    overall: Moments

    @property
    def count(self) -> Column:
        """The number of input rows aggregated into each row of the table."""
        return F.col("products")[0].cast("long")

    def centred_sums(self, fill_values: Sequence[float]) -> dict[str, Column]:
        """Return the per-key sum of deviations from the overall mean for each imputed feature and the label."""
        names = self.overall.schema.numbers
        products = F.col("products")
        origin = self.overall.origin.tolist()
        means = self.overall.filled(fill_values)[0].tolist()
        sums = [
            products[1 + index] - products[0] * (means[index] - origin[index])
            for index in range(len(names))
        ]
        for index, fill_value in enumerate(fill_values):
            sums[index] += products[1 + len(names) + index] * (
                fill_value - origin[index]
            )
        return dict(zip(names, sums))


def build_moment_table(df: DataFrame, schema: RecordSchema, key: str) -> MomentTable:
    """Compute and materialize the moments for each value of a key of unbounded cardinality."""
    require_columns(df, [key, *schema.numbers])
    n_cols = len(schema.numbers)

    def build_with_origin(origin: Sequence[float]) -> MomentTable:
        moments_df = materialize(
            _sum_products(df, schema, [key], origin, has_gaps=True), "moments"
        )
        overall_aggregates = _moment_aggregates(
            origin,
            [f"products[{index}]" for index in range(n_cols * (2 * n_cols + 1))],
            [f"low[{index}]" for index in range(n_cols)],
            [f"high[{index}]" for index in range(n_cols)],
        )
        return MomentTable(
            moments_df,
            Moments.from_row(schema, moments_df.agg(*overall_aggregates).first()),
        )

    moment_table = build_with_origin(_estimate_origin(df, schema))
    origin = moment_table.overall.better_origin()
    return build_with_origin(origin) if origin else moment_table


def _estimate_origin(df: DataFrame, schema: RecordSchema) -> list[float]:
    """Estimate each column's median from the first few rows. The choice of origin affects only rounding error."""
    sample_rows = df.select(*schema.numbers).take(ORIGIN_SAMPLE_ROWS)
    columns = (
        [row[name] for row in sample_rows if row[name] is not None]
        for name in schema.numbers
    )
    return [
        float(median_low([*filter(math.isfinite, column)] or [0])) for column in columns
    ]


def _sum_products(
    df: DataFrame,
    schema: RecordSchema,
    keys: Sequence[str],
    origin: Sequence[float],
    has_gaps: bool,
) -> DataFrame:
    """Return one row of ``MOMENT_COLUMNS`` per key. With map-side aggregation, a hot key costs nothing extra."""
    input_cols = [f"_known{index}" for index in range(len(origin))]
    value_cols = [f"_value{index}" for index in range(len(origin))]
    indicator_cols = [f"_gap{index}" for index in range(len(origin) - 1)]
    offsets = [f"{name} - {centre!r}D" for name, centre in zip(input_cols, origin)]
    numeric_df = df.select(
        *keys,
        *[
            nan_to_null(F.col(name)).alias(alias)
            for name, alias in zip(schema.numbers, input_cols)
        ],
    )
    vectors_df = numeric_df.selectExpr(
        "*",
        *[
            f"coalesce({offset}, 0D) AS {value_col}"
            for offset, value_col in zip(offsets[:-1], value_cols)
        ],
        f"coalesce({offsets[-1]}, double('NaN')) AS {value_cols[-1]}",
        *[
            f"double({name} IS NULL) AS {indicator_col}"
            for name, indicator_col in zip(input_cols, indicator_cols)
        ],
    )

    def build_product_sql(left: str, right: str) -> str | None:
        """Return the SQL for a product, or None if it is always 0.

        An indicator is 0 wherever its feature's value is non-zero, and equals its own square.
        Spark computes identical aggregates only once.
        """
        if right in indicator_cols:
            if not has_gaps or (left, right) in zip(value_cols, indicator_cols):
                return None
            if left in ("1D", right):
                return right
        return f"{left} * {right}"

    products = [
        build_product_sql(*pair)
        for pair in combinations_with_replacement(
            ["1D", *value_cols, *indicator_cols], 2
        )
    ]
    return vectors_df.groupBy(*keys).agg(
        *_moment_aggregates(origin, products, input_cols, input_cols)
    )


def _moment_aggregates(
    origin: Sequence[float],
    products: Sequence[str | None],
    lows: Sequence[str],
    highs: Sequence[str],
) -> list[Column]:
    """Build the aggregate expressions for ``MOMENT_COLUMNS``. None denotes a product that is always 0.

    Using SQL strings avoids hundreds of calls into the JVM.
    """
    arrays = (
        [f"{centre!r}D" for centre in origin],
        [f"coalesce(sum({product}), 0D)" if product else "0D" for product in products],
        [f"min({low})" for low in lows],
        [f"max({high})" for high in highs],
    )
    return [
        F.expr(f"array({', '.join(array)}) AS {name}")
        for name, array in zip(MOMENT_COLUMNS, arrays)
    ]
