"""Tests comparing moment-based fits with row-level NumPy fits and with MLlib."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression

from pricewright import LAPTOP, InvalidInput, NotConverged, NotEnoughData, RecordSchema
from pricewright.evaluation.diagnostics import coefficient_statistics
from pricewright.models.least_squares import (
    NormalEquations,
    fit_linear,
    fit_moments,
    compute_rmse,
)
from pricewright.models.robust import fit_huber
from pricewright.models.scoring import predict
from pricewright.operators.casting import cast_records
from pricewright.operators.cleaning import filter_usable_rows
from pricewright.operators.moments import Moments, compute_moments, build_moment_table
from pricewright.operators.splitting import random_split
from pricewright.plans import fitting
from pricewright.plans.tables import Tables
from pricewright.support.frames import create_small_dataframe
from tests.fixtures import (
    FLAT_SCHEMA,
    build_design_matrix,
    make_flats_df,
    generate_flat_rows,
    solve_least_squares,
)
from tests.helpers import offer_matrices, to_tuples


def get_unit_weights(model):
    return [*model.unit_coefs, model.unit_intercept]


def fit_mllib_pipeline(train_df):
    imputed_cols = [f"filled_{name}" for name in LAPTOP.features]
    stages = [
        Imputer(inputCols=LAPTOP.features, outputCols=imputed_cols),
        VectorAssembler(inputCols=imputed_cols, outputCol="vector"),
        StandardScaler(inputCol="vector", outputCol="scaled", withMean=True),
        LinearRegression(featuresCol="scaled", labelCol="price"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def test_single_pass_fit_matches_mllib_pipeline(spark, tables):
    train_df = Tables(spark, tables).split_laptops().train
    model, (*_, scaler, regression) = (
        fit_linear(train_df, LAPTOP),
        fit_mllib_pipeline(train_df).stages,
    )
    assert [scale.mean for scale in model.preparation.scales] == pytest.approx(
        scaler.mean.toArray()
    )
    assert [scale.std for scale in model.preparation.scales] == pytest.approx(
        scaler.std.toArray()
    )
    assert [*model.coefs, model.intercept] == pytest.approx(
        [*regression.coefficients, regression.intercept]
    )


def test_random_split_job_metrics_match_mllib(spark, sample_tables):
    split = random_split(Tables(spark, sample_tables).csv_records())
    train_df, test_df = (
        filter_usable_rows(cast_records(raw_df, LAPTOP), LAPTOP)
        for raw_df in (split.train, split.test)
    )
    scored_df = fit_mllib_pipeline(train_df).transform(test_df)
    report = fitting.train_and_evaluate_random_split(spark, sample_tables).first()
    assert (report.n_train, report.n_test) == (train_df.count(), test_df.count())
    for metric in ("mae", "rmse", "r2"):
        evaluator = RegressionEvaluator(labelCol="price", metricName=metric)
        assert report[metric] == pytest.approx(evaluator.evaluate(scored_df))


def test_weights_and_rmse_match_numpy_on_imputed_rows(spark):
    train_rows = generate_flat_rows(300)
    test_rows = generate_flat_rows(50, seed=2)
    model = fit_linear(make_flats_df(spark, train_rows), FLAT_SCHEMA)
    weights = solve_least_squares(*build_design_matrix(train_rows))
    assert get_unit_weights(model) == pytest.approx(weights)
    matrix, rents = build_design_matrix(test_rows, like=train_rows)
    expected = math.sqrt(np.mean((matrix @ weights - rents) ** 2))
    assert compute_rmse(
        compute_moments(make_flats_df(spark, test_rows), FLAT_SCHEMA), model
    ) == pytest.approx(expected)


def test_direct_and_merged_moments_preserve_precision_with_large_offsets(spark):
    base_rows = generate_flat_rows(300)
    offset_rows = [
        (rooms, area and area + 1e9, rent + 1e10) for rooms, area, rent in base_rows
    ]
    partial_moments = [
        compute_moments(make_flats_df(spark, rows), FLAT_SCHEMA)
        for rows in (offset_rows[:100], [], offset_rows[100:])
    ]
    for moments in (
        compute_moments(make_flats_df(spark, offset_rows), FLAT_SCHEMA),
        sum(partial_moments, Moments.empty(FLAT_SCHEMA)),
    ):
        restored = Moments.from_row(FLAT_SCHEMA, moments.to_row())
        assert fit_moments(restored).unit_coefs == pytest.approx(
            solve_least_squares(*build_design_matrix(base_rows))[:2], rel=1e-6
        )


def test_moments_preserve_precision_with_leading_nulls(spark):
    base_rows = [(1, None, 500.0)] * 200 + generate_flat_rows(300)
    offset_df = make_flats_df(
        spark, [(rooms, area and area + 1e9, rent) for rooms, area, rent in base_rows]
    )
    for moments in (
        compute_moments(offset_df, FLAT_SCHEMA),
        build_moment_table(offset_df, FLAT_SCHEMA, "town").overall,
    ):
        assert fit_moments(moments).unit_coefs == pytest.approx(
            solve_least_squares(*build_design_matrix(base_rows))[:2], rel=1e-6
        )


def test_fit_preserves_precision_with_millions_of_repeated_values_in_one_partition(
    spark,
):
    df = spark.range(0, 3_000_000, numPartitions=1).selectExpr(
        "int(id % 3) AS rooms",
        "if(id % 2 = 0, 15.6D, 14.1D) AS area",
        "999.99D + id % 5 + rooms + area AS rent",
    )
    assert fit_linear(df, FLAT_SCHEMA).unit_coefs == pytest.approx([1, 1], rel=1e-10)


def test_fit_supports_arbitrary_feature_count(spark):
    feature_cols = [f"x{i}" for i in range(12)]
    features_df = spark.range(500).selectExpr(
        *[f"rand({seed}) AS {name}" for seed, name in enumerate(feature_cols)]
    )
    train_df = features_df.selectExpr(
        "*",
        " + ".join(f"{weight} * {name}" for weight, name in enumerate(feature_cols))
        + " AS y",
    )
    model = fit_linear(
        train_df, RecordSchema(train_df.schema, tuple(feature_cols), "y")
    )
    assert get_unit_weights(model) == pytest.approx([*range(12), 0], abs=1e-9)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(rooms, 0.1, 2.0 * rooms + 1) for rooms in (1, 2, 3)], [2, 0, 1]),
        ([(rooms, rooms**2 / 3, 0.1) for rooms in (1, 2, 3)], [0, 0, 0.1]),
        ([(1, 2.0, 3.0)], [0, 0, 3]),
    ],
    ids=["constant feature", "constant label", "single row"],
)
def test_zero_variance_yields_zero_coefficients(spark, rows, expected):
    assert get_unit_weights(
        fit_linear(make_flats_df(spark, rows), FLAT_SCHEMA)
    ) == pytest.approx(expected, abs=0, rel=1e-9)


def test_fit_is_optimal_with_collinear_features(spark):
    df = make_flats_df(
        spark, [(rooms, 0.3 * rooms, 2.0 * rooms + 1) for rooms in range(5)]
    )
    model = fit_linear(df, FLAT_SCHEMA)
    assert [row.prediction for row in predict(df, model).collect()] == pytest.approx(
        [1, 3, 5, 7, 9]
    )
    assert compute_rmse(compute_moments(df, FLAT_SCHEMA), model) == 0


@pytest.mark.parametrize(
    ("rows", "error"),
    [
        ([], NotEnoughData),
        ([(None, 1.0, 1.0)], NotEnoughData),
        ([(1, math.inf, 1.0)], InvalidInput),
        ([(1, 1.0, 1.0), (2, 2.0, None)], InvalidInput),
    ],
)
def test_fit_raises_on_insufficient_or_invalid_data(spark, rows, error):
    with pytest.raises(error):
        fit_linear(make_flats_df(spark, rows), FLAT_SCHEMA)


def test_lasso_satisfies_kkt_conditions(spark, tables):
    features, prices = offer_matrices(tables).standardized_train()
    *coefs, intercept = np.array(
        [coef for _, coef in to_tuples(fitting.fit_lasso(spark, tables))]
    )
    alpha = 0.05 * prices.std(ddof=1)
    residuals = prices - intercept - features @ coefs
    assert residuals.mean() == pytest.approx(0, abs=1e-8)
    assert 0 in coefs
    for coef, neg_gradient in zip(coefs, features.T @ residuals / len(prices)):
        assert (
            neg_gradient == pytest.approx(alpha * np.sign(coef))
            if coef
            else abs(neg_gradient) <= alpha
        )


def test_lasso_path_ranges_from_least_squares_to_zero_coefficients(spark):
    equations = NormalEquations.of(
        compute_moments(make_flats_df(spark, generate_flat_rows(100)), FLAT_SCHEMA)
    )
    assert equations.lasso(0).coefs == pytest.approx(equations.least_squares().coefs)
    assert equations.lasso(equations.label_std).coefs == (0, 0)


def test_sentinel_row_does_not_cause_false_collinearity(spark, sample_tables):
    non_null_df = (
        Tables(spark, sample_tables)
        .split_laptops()
        .train.dropna(subset=["ram_size", "storage_capacity"])
    )
    numeric_df = non_null_df.select(*LAPTOP.numbers)
    train_df = numeric_df.union(
        create_small_dataframe(
            spark, [(2.5, 2**31 - 1, 2**31 - 1, 15.6, 1.8, 999.0)], numeric_df.schema
        )
    )
    rmse = RegressionEvaluator(labelCol="price").evaluate
    expected = rmse(fit_mllib_pipeline(train_df).transform(train_df))
    assert rmse(predict(train_df, fit_linear(train_df, LAPTOP))) == pytest.approx(
        expected, rel=1e-7
    )
    assert (
        coefficient_statistics(train_df, LAPTOP)
        .dropna(subset=["coef", "std_error", "t_value"])
        .count()
        == 6
    )


@pytest.mark.parametrize("count", [10, 5_000, 4_000_000])
def test_exact_collinearity_is_detected_regardless_of_row_count(spark, count):
    column_exprs = "int(id % 7) rooms", "0.1D * rooms + 3.7D area", "id % 5D rent"
    df = spark.range(count, numPartitions=1).selectExpr(*column_exprs)
    assert NormalEquations.of(compute_moments(df, FLAT_SCHEMA)).whitening().shape == (
        2,
        1,
    )


def test_fit_raises_not_converged_at_iteration_limit(spark):
    train_df = make_flats_df(spark, generate_flat_rows(200))
    with pytest.raises(NotConverged, match="lasso"):
        NormalEquations.of(compute_moments(train_df, FLAT_SCHEMA)).lasso(
            1.0, max_sweeps=2
        )
    with pytest.raises(NotConverged, match="Huber"):
        fit_huber(train_df, FLAT_SCHEMA, max_steps=2)
