"""Tests for isotonic calibration, checked against MLlib and hand-computed values."""

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression

from pricewright import InvalidInput, NotEnoughData
from pricewright.models.calibration import IsotonicCurve, fit_isotonic_curve
from pricewright.models.scoring import predict
from pricewright.plans import scoring
from pricewright.plans.tables import Tables
from pricewright.support.frames import create_small_dataframe
from tests.helpers import assert_same_rows, to_tuples


def test_calibration_matches_mllib_and_persists_curve(spark, tables, shared_folder):
    result_df = scoring.recalibrate_predictions(spark, tables)
    split = Tables(spark, tables).split_laptops()
    latest_model = Tables(spark, tables).price_models()[-1]
    train_df, test_df = (
        predict(df, latest_model.model) for df in (split.train, split.test)
    )
    isotonic = IsotonicRegression(
        featuresCol="prediction", labelCol="price", predictionCol="calibrated"
    )
    assert_same_rows(
        result_df, isotonic.fit(train_df).transform(test_df).select(result_df.columns)
    )
    assert (
        np.diff(
            [
                value
                for _, value in sorted(
                    to_tuples(result_df.select("prediction", "calibrated"))
                )
            ]
        )
        >= 0
    ).all()

    [path] = map(str, shared_folder.rglob("curve-*"))
    assert_same_rows(
        IsotonicCurve.load(spark, path, latest_model.model_id)
        .apply(test_df)
        .select(result_df.columns),
        result_df,
    )
    with pytest.raises(InvalidInput, match="belongs to model"):
        IsotonicCurve.load(spark, path, -1)


def test_isotonic_fit_pools_ties_and_adjacent_violators_and_rejects_empty_input(spark):
    schema = "prediction double, rent double"
    curve = fit_isotonic_curve(
        create_small_dataframe(spark, [(1, 1), (2, 9), (2, 3), (3, 3), (5, 7)], schema),
        "rent",
    )
    scored_df = create_small_dataframe(
        spark, [(value, 0) for value in (0, 1.5, 2.5, 4, 9, None)], schema
    )
    assert [row.calibrated for row in curve.apply(scored_df).collect()] == [
        1,
        3,
        5,
        6,
        7,
        None,
    ]
    with pytest.raises(NotEnoughData):
        fit_isotonic_curve(scored_df.limit(0), "rent")
