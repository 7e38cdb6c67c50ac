"""Helpers for comparing results and reading the test tables without Spark."""

from __future__ import annotations

import functools
import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.plans.preparation_sql import MEAN_IMPUTED_OFFERS

TABLE_NAMES = (
    "history_csv",
    "history_records",
    "laptops",
    "feed_lines",
    "price_models",
)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with a view for each table in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


@dataclass(frozen=True)
class OfferMatrices:
    """Imputed features and prices of the usable offers, split into train and test sets."""

    train: np.ndarray
    train_prices: np.ndarray
    train_ids: np.ndarray
    test: np.ndarray
    test_prices: np.ndarray

    def standardized_train(self) -> tuple[np.ndarray, np.ndarray]:
        return (self.train - self.train.mean(axis=0)) / self.train.std(
            axis=0, ddof=1
        ), self.train_prices


@functools.cache
def offer_matrices(folder: str) -> OfferMatrices:
    offers = run_sql(
        folder, f"FROM ({MEAN_IMPUTED_OFFERS}) JOIN laptops USING (laptop_id)"
    ).to_pandas()
    features = offers.filter(like="_imputed").to_numpy(float)
    prices = offers.price.values
    is_train = offers.is_train.values
    ids = offers.laptop_id.values
    return OfferMatrices(
        features[is_train],
        prices[is_train],
        ids[is_train],
        features[~is_train],
        prices[~is_train],
    )


def add_intercept_column(features: np.ndarray) -> np.ndarray:
    """Append a column of ones for the intercept."""
    return np.c_[features, np.ones(len(features))]


def assert_near_quantile(
    estimate: float, values: Iterable[float], quantile: float
) -> None:
    """Assert that the quantile estimate has a relative rank error of at most 0.001."""
    sorted_values = sorted(values)
    low = math.floor((quantile - 0.001) * len(sorted_values))
    high = math.ceil((quantile + 0.001) * len(sorted_values)) + 1
    assert (
        sorted_values[max(low, 1) - 1]
        <= estimate
        <= sorted_values[min(high, len(sorted_values)) - 1]
    )


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> None:
    """Assert that the result has the same column names, types and rows as the reference query."""
    actual = result_df.toArrow()
    expected = run_sql(folder, query)
    assert [
        (field.name, _normalize_type_name(field.type)) for field in actual.schema
    ] == [(field.name, _normalize_type_name(field.type)) for field in expected.schema]
    assert_same_rows(actual, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(to_tuples(dataset), key=_sort_key) for dataset in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot reorder rows that have a key."""
    row = [
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    ]
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (
            f"{round(value, 9) + 0.0:.7e}"
            if isinstance(value, float)
            else str(value is None)
        )
        for value in row
    ]


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return str(data_type).removeprefix("large_").removesuffix("_view")
