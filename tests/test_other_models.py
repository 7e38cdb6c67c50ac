"""Tests comparing robust, grouped and forest models with brute-force, row-level computations."""

import numpy as np
import pytest

from pricewright import NotEnoughData
from pricewright.models.forest import fit_forest
from pricewright.models.grouped import fit_group_intercepts, fit_per_group
from pricewright.models.robust import fit_huber, fit_trimmed
from pricewright.plans import fitting
from tests.fixtures import (
    FLAT_SCHEMA,
    build_design_matrix,
    make_flats_df,
    generate_flat_rows,
    solve_least_squares,
)
from tests.helpers import (
    assert_same_rows,
    offer_matrices,
    to_tuples,
    add_intercept_column,
)

LINEAR_ROWS = [
    (rooms, float(area), 3.0 * rooms + area / 7)
    for rooms in range(5)
    for area in range(9)
]


def predictions(scored_df):
    return [row.prediction for row in scored_df.orderBy("id").collect()]


def fit_huber_irls(matrix, labels):
    weights = solve_least_squares(matrix, labels)
    scale = np.std(labels - matrix @ weights)
    for _ in range(500):
        residuals = labels - matrix @ weights
        scale = np.sqrt(np.mean(np.clip(residuals, -1.35 * scale, 1.35 * scale) ** 2))
        sample_weights = 1.35 * scale / np.maximum(np.abs(residuals), 1.35 * scale)
        weights = np.linalg.solve(
            matrix.T * sample_weights @ matrix, matrix.T * sample_weights @ labels
        )
    return [*weights, scale]


def test_huber_fit_matches_irls_reference(spark, tables):
    features, prices = offer_matrices(tables).standardized_train()
    terms, coefs = zip(*to_tuples(fitting.fit_huber(spark, tables)))
    assert terms[-2:] == ("intercept", "scale")
    assert coefs == pytest.approx(
        fit_huber_irls(add_intercept_column(features), prices), abs=0.02
    )


@pytest.mark.parametrize("typo", [1e5, 1e12])
def test_huber_fit_is_robust_to_label_outlier(spark, typo):
    rows = [*generate_flat_rows(300), (1, 20.0, typo)]
    fit = fit_huber(make_flats_df(spark, rows), FLAT_SCHEMA)
    actual = [*fit.model.unit_coefs, fit.model.unit_intercept, fit.scale]
    assert actual == pytest.approx(fit_huber_irls(*build_design_matrix(rows)), abs=0.02)


def test_huber_fit_handles_all_constant_features(spark):
    rents = np.array([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0])
    fit = fit_huber(
        make_flats_df(spark, [(1, 1.0, rent) for rent in rents]), FLAT_SCHEMA
    )
    assert fit.model.coefs == (0, 0)
    assert [fit.model.intercept, fit.scale] == pytest.approx(
        fit_huber_irls(np.ones((7, 1)), rents), abs=0.02
    )


def test_perfect_fit_has_zero_scale_and_no_outliers(spark):
    df = make_flats_df(spark, LINEAR_ROWS)
    assert fit_huber(df, FLAT_SCHEMA).scale == 0
    assert [
        (fit.n_fitted, fit.n_dropped, fit.rmse) for fit in fit_trimmed(df, FLAT_SCHEMA)
    ] == [(45, 0, 0)]


def test_outlier_trimming_matches_numpy_reference(spark, tables):
    offers, expected = offer_matrices(tables), []
    matrix = add_intercept_column(offers.train)
    prices = offers.train_prices
    while len(expected) < 10 and (not expected or expected[-1][2]):
        weights = solve_least_squares(matrix, prices)
        abs_residuals = np.abs(prices - matrix @ weights)
        rmse = np.sqrt(np.mean(abs_residuals**2))
        inlier_mask = abs_residuals <= 3 * rmse
        test_mae = np.abs(
            offers.test_prices - add_intercept_column(offers.test) @ weights
        ).mean()
        expected.append(
            (len(expected) + 1, len(prices), int((~inlier_mask).sum()), rmse, test_mae)
        )
        matrix = matrix[inlier_mask]
        prices = prices[inlier_mask]
    assert_same_rows(fitting.refit_trimming_outliers(spark, tables), expected)


def generate_town_rows():
    group_sizes = {"Big": 80, "big": 30, "Edge": 20, "Small": 19, None: 40}
    return [
        (town, rooms, area, rent * (1 + seed / 4))
        for seed, (town, size) in enumerate(group_sizes.items())
        for rooms, area, rent in generate_flat_rows(size, seed)
    ]


def test_groups_meeting_min_rows_get_their_own_model(spark):
    train_rows = generate_town_rows()
    test_rows = [
        (town, *row)
        for town in ("Big", "big", "Edge", "Small", "New", None)
        for row in generate_flat_rows(9, 9, 0.3)
    ]
    scored_df = fit_per_group(
        make_flats_df(spark, train_rows), FLAT_SCHEMA, "town", min_rows=20
    ).predict(make_flats_df(spark, test_rows))
    expected = []
    for row_id, row in enumerate(test_rows):
        has_own_model = row[0] in ("Big", "big", "Edge")
        fit_rows = [
            train_row
            for train_row in train_rows
            if train_row[0] == row[0] or not has_own_model
        ]
        expected.append(
            (
                row_id,
                has_own_model,
                build_design_matrix([row], like=train_rows)[0][0]
                @ solve_least_squares(*build_design_matrix(fit_rows, like=train_rows)),
            )
        )
    assert_same_rows(scored_df.select("id", "own_model", "prediction"), expected)


def test_group_intercepts_match_one_hot_encoded_fit(spark):
    train_rows = generate_town_rows()
    test_rows = [("New", None, None, 0.0), *train_rows]

    def build_one_hot_matrix(rows):
        town_indicators = np.array(
            [[row[0] == town for town in ("Big", "big", "Edge")] for row in rows]
        )
        return np.c_[build_design_matrix(rows, like=train_rows)[0], town_indicators]

    scored_df = fit_group_intercepts(
        make_flats_df(spark, train_rows), FLAT_SCHEMA, "town", min_rows=20
    ).predict(make_flats_df(spark, test_rows))
    assert predictions(scored_df) == pytest.approx(
        build_one_hot_matrix(test_rows)
        @ solve_least_squares(
            build_one_hot_matrix(train_rows), build_design_matrix(train_rows)[1]
        )
    )


def test_unseen_group_gets_null_prediction(spark):
    train_rows = [
        (town, rooms, area, rooms + area)
        for town, area in (("A", 0.1), ("B", 10.7))
        for rooms in range(3)
    ]
    test_df = make_flats_df(
        spark, [("A", 7, 0.1, 0.0), ("C", 7, 0.1, 0.0), (None, 7, 0.1, 0.0)]
    )
    scored_df = fit_group_intercepts(
        make_flats_df(spark, train_rows), FLAT_SCHEMA, "town", min_rows=3
    ).predict(test_df)
    assert predictions(scored_df) == [pytest.approx(7.1), None, None]


@pytest.mark.parametrize("fit", [fit_per_group, fit_group_intercepts])
def test_grouped_fits_raise_on_empty_input(spark, fit):
    with pytest.raises(NotEnoughData):
        fit(make_flats_df(spark, []), FLAT_SCHEMA, "town")


def test_forest_outperforms_linear_model_on_held_out_offers(spark, tables):
    offers = offer_matrices(tables)
    linear_predictions = add_intercept_column(offers.test) @ solve_least_squares(
        add_intercept_column(offers.train), offers.train_prices
    )
    scored_pdf = fitting.fit_tree_ensemble(spark, tables).toPandas()
    assert sorted(scored_pdf.price) == sorted(offers.test_prices)
    assert (
        np.abs(scored_pdf.price.values - scored_pdf.prediction.values).mean()
        < np.abs(offers.test_prices - linear_predictions).mean()
    )


def test_forest_extrapolates_on_linear_data(spark):
    forest = fit_forest(make_flats_df(spark, LINEAR_ROWS * 5), FLAT_SCHEMA)
    assert predictions(
        forest.predict(make_flats_df(spark, [(100, 700.0, 0.0)] * 2))
    ) == pytest.approx([400, 400])


def test_error_limit_reduces_label_outlier_influence_on_leaf(spark):
    train_df = make_flats_df(spark, [(3, 60.0, 1e6), *generate_flat_rows(400, gaps=0)])
    forests = (
        fit_forest(train_df, FLAT_SCHEMA, min_leaf_rows=5, error_limit=limit)
        for limit in (3.0, None)
    )
    clipped, unclipped = (
        predictions(forest.predict(train_df))[0] for forest in forests
    )
    assert clipped < unclipped / 2
