"""Test exact rank search against a plain sort, and sketches against their error bounds."""

import math
import random
from bisect import bisect_right

import numpy as np
import pytest

from pricewright import LAPTOP
from pricewright.operators.profiling import (
    compute_correlations,
    sketch_numeric_columns,
    compute_stability_index,
)
from pricewright.operators.ranks import equal_frequency_ranks, values_at_ranks
from pricewright.plans.profiling import approx_column_profile
from pricewright.plans.scoring import approx_error_quantiles
from pricewright.plans.tables import Tables
from pricewright.support.frames import create_small_dataframe
from tests.fixtures import FLAT_SCHEMA, make_flats_df, generate_flat_rows
from tests.helpers import assert_near_quantile, assert_same_rows, to_tuples

RNG = random.Random(3)
EXTREMES = [
    -math.inf,
    -1.7e308,
    -1e-300,
    -0.0,
    0.0,
    5e-324,
    1e-300,
    1e-9,
    1.7e308,
    math.inf,
]
DISTRIBUTIONS = {
    "single": [4.0],
    "fewer than parts": [3.0, 1.0, 2.0],
    "spread": [RNG.gauss(0, 100) for _ in range(3000)],
    "one hot value": [
        7.0 if RNG.random() < 0.8 else RNG.gauss(7, 0.001) for _ in range(12_000)
    ],
    "narrow and far from zero": [1e12 + RNG.random() for _ in range(12_000)],
    "extreme": RNG.choices(EXTREMES, k=300),
}


def assert_ranks_match_sorted_values(spark, values):
    tiebreakers = [
        -(2**63),
        2**63 - 1,
        *RNG.sample(range(2**62, 2**62 + 10**6), len(values)),
    ]
    df = create_small_dataframe(
        spark,
        [*zip(values, tiebreakers), (None, 1), (math.nan, 2)],
        "x double, id long",
    )
    ranks = equal_frequency_ranks(10)(len(values))

    sorted_pairs = sorted(zip(values, tiebreakers))
    sorted_values = sorted(values)
    assert values_at_ranks(df, ["x"], equal_frequency_ranks(10), tie="id")["x"] == (
        len(values),
        [(*sorted_pairs[rank - 1], rank) for rank in ranks],
    )
    assert values_at_ranks(df, ["x"], equal_frequency_ranks(10))["x"].found == [
        (
            sorted_values[rank - 1],
            0,
            bisect_right(sorted_values, sorted_values[rank - 1]),
        )
        for rank in ranks
    ]


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_ranks_are_exact(spark, name):
    assert_ranks_match_sorted_values(spark, DISTRIBUTIONS[name])


def test_ranks_are_exact_after_repeated_cell_splits(spark, monkeypatch):
    monkeypatch.setattr("pricewright.operators.ranks.PARTS_PER_CELL", 8)
    assert_ranks_match_sorted_values(spark, DISTRIBUTIONS["one hot value"])


def test_all_null_column_has_no_ranks(spark):
    rankings = values_at_ranks(
        make_flats_df(spark, [(1, None, 0.0)]), ["area", "rooms"], lambda count: [count]
    )
    assert rankings == {"area": (0, []), "rooms": (1, [(1.0, 0, 1)])}


def test_column_sketches_stay_within_error_bounds(spark, tables):
    offers = Tables(spark, tables).laptops().toPandas()
    profile = approx_column_profile(spark, tables).collect()
    assert [row.column_name for row in profile] == list(LAPTOP.numbers)
    for name, n_finite, n_distinct, *quartiles in profile:
        values = offers[name][np.isfinite(offers[name])]
        assert n_finite == len(values)
        assert abs(n_distinct - values.nunique()) <= max(2, 0.05 * values.nunique())
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, values, probability)


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    count = 1_000_000
    df = spark.range(0, count, numPartitions=100).selectExpr(
        f"double(id * 7919 % {count}) AS x"
    )
    [(_, n_finite, n_distinct, *quartiles)] = sketch_numeric_columns(
        df, ["x"]
    ).collect()
    assert (n_finite, n_distinct) == (count, pytest.approx(count, rel=0.05))
    assert quartiles == pytest.approx(
        [0.25 * count, 0.5 * count, 0.75 * count], abs=0.001 * count
    )


def test_sketches_skip_null_and_non_finite_values_and_normalize_negative_zero(spark):
    df = make_flats_df(spark, [(None, 0.0, math.inf), (None, -0.0, math.nan)])
    assert to_tuples(sketch_numeric_columns(df, FLAT_SCHEMA.numbers)) == [
        ("rooms", 0, 0, None, None, None),
        ("area", 2, 1, 0.0, 0.0, 0.0),
        ("rent", 0, 0, None, None, None),
    ]


def test_error_quantiles_stay_within_bounds_for_every_brand(spark, tables):
    errors = {}
    for brand, price, prediction in (
        Tables(spark, tables).scored_laptops()["brand", "price", "prediction"].collect()
    ):
        errors.setdefault(brand, []).append(abs(price - prediction))
    result = approx_error_quantiles(spark, tables).collect()
    assert {row.brand: row.n_rows for row in result} == {
        brand: len(values) for brand, values in errors.items()
    }
    for brand, _, *estimates in result:
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, errors[brand], probability)


def test_correlation_is_null_for_constant_column_or_empty_input(spark):
    df = make_flats_df(
        spark, [(1, 0.1, 6.0), (2, 0.1, 4.0), (3, 0.1, 2.0), (None, 7.0, math.inf)]
    )
    assert_same_rows(
        compute_correlations(df, FLAT_SCHEMA),
        [
            ("rooms", "area", 3, None),
            ("rooms", "rent", 3, -1.0),
            ("area", "rent", 3, None),
        ],
    )
    assert [
        row[2:]
        for row in to_tuples(
            compute_correlations(make_flats_df(spark, []), FLAT_SCHEMA)
        )
    ] == [(0, None)] * 3


def test_stability_index_is_zero_for_identical_inputs_and_null_for_empty_input(spark):
    df = make_flats_df(spark, generate_flat_rows(100))
    empty_df = make_flats_df(spark, [])
    assert to_tuples(compute_stability_index(df, df, ["area"])) == [("area", 0.0)]
    assert to_tuples(compute_stability_index(df, empty_df, ["area"])) == [
        ("area", None)
    ]
    assert to_tuples(compute_stability_index(empty_df, df, ["area"])) == [
        ("area", None)
    ]
