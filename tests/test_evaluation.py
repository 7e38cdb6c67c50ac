"""Tests for metrics, reports, model validation, regression diagnostics and uncertainty intervals."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright import LAPTOP, NotEnoughData
from pricewright.evaluation import reports
from pricewright.evaluation.diagnostics import (
    coefficient_statistics,
    get_most_influential_rows,
)
from pricewright.evaluation.uncertainty import bootstrap_mae, conformal_margin
from pricewright.evaluation.validation import (
    backtest_weekly,
    cross_validate,
    learning_curve,
    forward_select_features,
    tune_ridge,
)
from pricewright.models.scoring import StoredModel, predict
from pricewright.plans import scoring, validation
from pricewright.plans.tables import Tables
from pricewright.support.frames import create_small_dataframe
from tests.fixtures import (
    FLAT_SCHEMA,
    BASE_TIME,
    make_flats_df,
    generate_flat_rows,
    make_rent_model,
    solve_least_squares,
)
from tests.helpers import (
    assert_same_rows,
    offer_matrices,
    to_tuples,
    add_intercept_column,
)

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")


def make_predictions_df(spark, label_prediction_pairs):
    rows = [(row_id, *pair) for row_id, pair in enumerate(label_prediction_pairs)]
    return create_small_dataframe(spark, rows, "id long, y double, prediction double")


def rmse(matrix, weights, labels):
    return math.sqrt(np.mean((matrix @ weights - labels) ** 2))


@pytest.mark.usefixtures("any_ansi_mode")
def test_only_msle_excludes_rows_and_zero_label_has_zero_percentage_error(spark):
    scored_df = make_predictions_df(
        spark, [(100, 110), (200, 180), (0, 10), (50, -10), (-20, -10)]
    )
    expected = (5, 22.0, 29.325757, 0.861825, 38.0, 0.009949)
    assert tuple(reports.error_report(scored_df, "y").first()) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_undefined_metrics_are_null(spark):
    assert to_tuples(reports.error_report(make_predictions_df(spark, []), "y")) == [
        (0, None, None, None, None, None)
    ]
    metrics = reports.error_report(
        make_predictions_df(spark, [(0.1, -1.0)] * 49), "y"
    ).first()
    assert (metrics.r2, metrics.msle) == (None, None)


def test_compare_models_selects_latest_on_tie_and_none_on_empty_input(spark):
    models = [
        StoredModel(model_id, BASE_TIME, make_rent_model(base=base))
        for model_id, base in [(1, 0.0), (2, 0.0), (3, 9e3)]
    ]
    comparison_df = reports.compare_models(
        make_flats_df(spark, generate_flat_rows(50)), models, "rent"
    )
    assert to_tuples(comparison_df.select("model_id", "is_best")) == [
        (1, False),
        (2, True),
        (3, False),
    ]
    assert to_tuples(
        reports.compare_models(make_flats_df(spark, []), models[:1], "rent")
    ) == [(1, 0, 0, *[None] * 5, False)]


@pytest.mark.parametrize("count", [0, 1, 3, 25])
def test_tied_predictions_are_split_across_calibration_bins(spark, count):
    report_df = reports.calibration_report(
        make_predictions_df(spark, [(index, 5.0) for index in range(count)]), "y", "id"
    )
    expected = {}
    for index in range(count):
        expected.setdefault(10 * index // count + 1, []).append(index)
    assert_same_rows(
        report_df.select("tile", "n_rows", "mean_y"),
        [(tile, len(ys), np.mean(ys)) for tile, ys in expected.items()],
    )


@pytest.mark.parametrize(
    ("count", "margin"),
    [(0, None), (1, 1), (8, 8), (9, 9), (10, 10), (19, 18), (100, 91)],
)
def test_conformal_margin_is_exact_order_statistic(spark, count, margin):
    assert (
        conformal_margin(
            make_predictions_df(spark, [(0, -error) for error in range(1, count + 1)]),
            "y",
        )
        == margin
    )


def test_prediction_intervals_have_90_percent_holdout_coverage(spark, sample_tables):
    is_covered = F.col("price").between(F.col("lower_bound"), F.col("upper_bound"))
    coverage = (
        validation.prediction_intervals(spark, sample_tables)
        .agg(F.avg(is_covered.cast("int")))
        .first()[0]
    )
    assert coverage == pytest.approx(0.9, abs=0.02)


def assert_matches_bootstrap_interval(result, errors):
    rng = np.random.default_rng(0)
    bounds = np.quantile(
        [rng.choice(errors, len(errors)).mean() for _ in range(3000)], [0.025, 0.975]
    )
    standard_error = errors.std(ddof=1) / math.sqrt(len(errors))
    assert (result.n_rows, result.mae) == (len(errors), pytest.approx(errors.mean()))
    assert [result.mae_low, result.mae_high] == pytest.approx(
        bounds, abs=0.4 * standard_error
    )


@pytest.mark.parametrize("count", [2, 7, 400])
def test_block_bootstrap_matches_row_bootstrap_interval(spark, count):
    errors = np.random.default_rng(count).lognormal(3, 1, count)
    df = make_flats_df(spark, [(0, 0.0, error) for error in errors])
    result = bootstrap_mae(
        df, [StoredModel(1, BASE_TIME, make_rent_model())], "rent", "id"
    ).first()
    assert_matches_bootstrap_interval(result, errors)


def test_bootstrap_interval_is_computed_per_stored_model(spark, tables):
    offers_df = Tables(spark, tables).usable_laptops()
    models = Tables(spark, tables).price_models()
    for stored_model, result in zip(
        models, scoring.bootstrap_mae_interval(spark, tables).collect(), strict=True
    ):
        errors = (
            predict(offers_df, stored_model.model)
            .selectExpr("abs(price - prediction)")
            .toArrow()[0]
            .to_numpy()
        )
        assert result.model_id == stored_model.model_id
        assert_matches_bootstrap_interval(result, errors)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], (0, None)), ([(0, 0.0, 3.0)], (1, 3.0))]
)
def test_bootstrap_interval_is_null_for_fewer_than_two_rows(spark, rows, expected):
    result_df = bootstrap_mae(
        make_flats_df(spark, rows),
        [StoredModel(1, BASE_TIME, make_rent_model())],
        "rent",
        "id",
    )
    assert to_tuples(result_df) == [(1, *expected, None, None)]


def test_cross_validation_raises_on_empty_fold(spark):
    with pytest.raises(NotEnoughData, match="folds"):
        cross_validate(
            make_flats_df(spark, generate_flat_rows(4)), FLAT_SCHEMA, F.col("id")
        )


def test_learning_curve_metrics_are_null_for_all_null_feature(spark):
    curve_df = learning_curve(
        make_flats_df(spark, [(1, None, 1.0)] * 40),
        FLAT_SCHEMA,
        F.col("id"),
        percents=[0, 100],
    )
    assert to_tuples(curve_df) == [(0, 0, None, None), (100, 40, None, None)]


def test_tie_breaking_prefers_smaller_penalty_and_earlier_feature(spark):
    constant_df = make_flats_df(spark, [(1, 1.0, float(rent)) for rent in range(60)])
    assert [
        row.is_best
        for row in tune_ridge(constant_df, FLAT_SCHEMA, F.col("id")).collect()
    ] == [True] + [False] * 4
    collinear_df = make_flats_df(
        spark, [(rooms, 0.3 * rooms, rooms**2.0) for rooms in range(60)]
    )
    assert [
        row.feature
        for row in forward_select_features(
            collinear_df, FLAT_SCHEMA, F.col("id")
        ).collect()
    ] == ["rooms", "area"]


def test_backtest_trains_only_on_rows_received_before_test_week(spark):
    sunday = "2025-03-09 23:59:59Z"
    monday = "2025-03-10 00:00:00Z"
    next_monday = "2025-03-17 00:00:00Z"
    rows = [
        (sunday, sunday, None, 1.0),
        (sunday, monday, 1.0, 2.0),
        (monday, sunday, 1.0, 3.0),
    ]
    rows += [(next_monday, next_monday, 1.0, 7.0), (None, sunday, 1.0, 1e6)]
    df = create_small_dataframe(
        spark, rows, "sent string, received string, area double, rent double"
    ).selectExpr(
        "timestamp(sent) sent",
        "timestamp(received) received",
        "1 rooms",
        "area",
        "rent",
    )
    backtest_df = backtest_weekly(df, FLAT_SCHEMA, "sent", "received", min_rows=1)
    assert [(str(week), *metrics) for week, *metrics in to_tuples(backtest_df)] == [
        ("2025-03-10", 1, 1, None, None),
        ("2025-03-17", 3, 1, 5.0, 5.0),
    ]


def test_forward_selection_matches_brute_force_refit(spark, tables):
    offers = offer_matrices(tables)
    selected = []
    expected = []
    for step in range(1, 6):
        candidates = []
        for feature in sorted(set(range(5)) - set(selected)):
            train, test = (
                add_intercept_column(matrix[:, [*selected, feature]])
                for matrix in (offers.train, offers.test)
            )
            weights = solve_least_squares(train, offers.train_prices)
            candidates.append(
                (
                    rmse(train, weights, offers.train_prices),
                    rmse(test, weights, offers.test_prices),
                    feature,
                )
            )
        *errors, best_feature = min(candidates)
        selected.append(best_feature)
        expected.append((step, LAPTOP.features[best_feature], *errors))
    assert_same_rows(validation.forward_feature_selection(spark, tables), expected)


def test_coefficient_statistics_match_ols_formulas(spark, tables):
    offers = offer_matrices(tables)
    matrix = add_intercept_column(offers.train)
    prices = offers.train_prices
    weights = solve_least_squares(matrix, prices)
    residual_variance = np.sum((prices - matrix @ weights) ** 2) / (len(prices) - 6)
    std_errors = np.sqrt(
        residual_variance * np.linalg.inv(matrix.T @ matrix).diagonal()
    )
    vifs = []
    for index, feature in enumerate(offers.train.T):
        other_features = np.delete(matrix, index, axis=1)
        vifs.append(
            feature.var()
            / rmse(
                other_features, solve_least_squares(other_features, feature), feature
            )
            ** 2
        )
    expected = zip(
        [*LAPTOP.features, "intercept"],
        weights,
        std_errors,
        weights / std_errors,
        [*vifs, None],
    )
    assert_same_rows(validation.coefficient_statistics(spark, tables), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        generate_flat_rows(3, gaps=0),
        [(1, n / 3, n**2.0) for n in range(9)],
        [(n, n / 3, n**2.0) for n in range(9)],
    ],
    ids=["no rows", "no freedom", "constant", "collinear"],
)
def test_coefficient_statistics_are_null_for_degenerate_fit(spark, rows):
    assert [
        row[1:]
        for row in to_tuples(
            coefficient_statistics(make_flats_df(spark, rows), FLAT_SCHEMA)
        )
    ] == [(None,) * 4] * 3


def test_perfect_fit_has_no_t_values_or_influential_rows(spark):
    df = make_flats_df(spark, [(n, n**2 / 7, 3 * n + n**2 / 7) for n in range(30)])
    assert [
        (row.std_error, row.t_value)
        for row in coefficient_statistics(df, FLAT_SCHEMA).collect()
    ] == [(0, None)] * 3
    assert get_most_influential_rows(df, FLAT_SCHEMA, "id").isEmpty()


def test_row_with_unit_leverage_has_no_cooks_distance(spark):
    df = make_flats_df(
        spark, [(9, 1.0, 5.0), *[(1, area, area**2) for area in (1.0, 2.0, 4.0, 8.0)]]
    )
    assert sorted(
        row.id for row in get_most_influential_rows(df, FLAT_SCHEMA, "id").collect()
    ) == [1, 2, 3, 4]


def test_influential_rows_match_cooks_distance_from_hat_matrix(spark, tables):
    offers = offer_matrices(tables)
    matrix = add_intercept_column(offers.train)
    prices = offers.train_prices
    residuals = prices - matrix @ solve_least_squares(matrix, prices)
    leverages = np.einsum(
        "ij,jk,ik->i", matrix, np.linalg.inv(matrix.T @ matrix), matrix
    )
    cooks_distances = (
        residuals**2
        * leverages
        / (6 * (residuals @ residuals) / (len(prices) - 6) * (1 - leverages) ** 2)
    )
    top_indices = np.lexsort([offers.train_ids, -cooks_distances])[:100]
    expected = zip(
        offers.train_ids[top_indices],
        leverages[top_indices],
        cooks_distances[top_indices],
    )
    assert_same_rows(validation.influential_rows(spark, tables), expected)
