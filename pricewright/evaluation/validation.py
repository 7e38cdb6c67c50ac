"""Out-of-sample validation strategies for least squares models.

Each strategy fits many models from a single aggregation: moments are computed per split in one
pass and merged as needed. Squared errors are also derived from the moments. Only absolute and
relative errors require a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput, NotEnoughData
from pricewright.evaluation.reports import error_report, select_lowest_error
from pricewright.functions.columns import count_true
from pricewright.functions.periods import utc_week
from pricewright.models.least_squares import (
    NormalEquations,
    can_fit,
    fit_moments,
    compute_rmse,
)
from pricewright.models.scoring import predict_by_key
from pricewright.operators.moments import (
    MAX_GROUPS,
    Moments,
    compute_moments_by_key,
    merge_moments,
)
from pricewright.operators.splitting import BUCKETS, TRAIN_PERCENT, hash_bucket
from pricewright.schema import RecordSchema
from pricewright.support.frames import (
    collect_bounded,
    for_many_passes,
    create_small_dataframe,
)


def cross_validate(
    df: DataFrame, schema: RecordSchema, key: Column, n_folds: int = 5
) -> DataFrame:
    """Return metrics per fold, hashing ``key`` into folds. The model and imputation are fitted on the other folds."""
    folds_df = df.withColumn(
        "fold", F.floor(hash_bucket(key) * n_folds / BUCKETS).cast("int")
    )
    fold_moments = {
        fold: moments
        for (fold,), moments in compute_moments_by_key(folds_df, schema, "fold").items()
    }
    if len(fold_moments) < n_folds:
        raise NotEnoughData(f"only {len(fold_moments)} of {n_folds} folds have rows")

    models = {
        fold: fit_moments(
            merge_moments(
                (fold_moments[other] for other in fold_moments if other != fold), schema
            )
        )
        for fold in fold_moments
    }
    report = error_report(
        predict_by_key(folds_df, "fold", models), schema.label, "fold"
    )
    n_train = F.lit(merge_moments(fold_moments.values(), schema).count) - F.col(
        "n_rows"
    )
    return report.select(
        "fold",
        n_train.alias("n_train"),
        F.col("n_rows").alias("n_test"),
        *report.columns[2:],
    )


def learning_curve(
    df: DataFrame,
    schema: RecordSchema,
    key: Column,
    percents: Sequence[int] = (5, 10, 20, 40, TRAIN_PERCENT),
) -> DataFrame:
    """Return train and test RMSE for increasing training sizes. Rows outside the largest one form the test set."""
    *incremental_moments, test_moments = _compute_split_moments(
        df, schema, key, percents
    )
    points = []
    for percent, train_moments in zip(percents, accumulate(incremental_moments)):
        model = fit_moments(train_moments) if can_fit(train_moments) else None
        points.append(
            (
                percent,
                train_moments.count,
                model and compute_rmse(train_moments, model),
                model and compute_rmse(test_moments, model),
            )
        )
    output_schema = (
        "train_percent int, n_train long, train_rmse double, test_rmse double"
    )
    return create_small_dataframe(df.sparkSession, points, output_schema)


def tune_ridge(
    df: DataFrame,
    schema: RecordSchema,
    key: Column,
    penalties: Sequence[float] = (0.0, 0.01, 0.1, 1.0, 10.0),
    boundaries: tuple[int, int] = (60, 80),
) -> DataFrame:
    """Return train, validation and test RMSE for each ridge penalty, splitting hash buckets at ``boundaries``.

    ``is_best`` marks the lowest validation RMSE, breaking ties by smallest penalty.
    """
    split_moments = _compute_split_moments(df, schema, key, boundaries)
    equations = NormalEquations.of(split_moments[0])
    models = {
        float(penalty): equations.least_squares(penalty)
        for penalty in sorted(penalties)
    }
    best_penalty = select_lowest_error(
        {
            penalty: compute_rmse(split_moments[1], model)
            for penalty, model in models.items()
        }
    )
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                penalty,
                *[compute_rmse(moments, model) for moments in split_moments],
                penalty == best_penalty,
            )
            for penalty, model in models.items()
        ],
        "penalty double, train_rmse double, validation_rmse double, test_rmse double, is_best boolean",
    )


def forward_select_features(
    df: DataFrame, schema: RecordSchema, key: Column, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Rank features by greedy forward selection on training RMSE, breaking ties by feature order."""
    train_moments, test_moments = _compute_split_moments(
        df, schema, key, [train_percent]
    )
    equations = NormalEquations.of(train_moments)
    selected, steps = [], []
    while candidates := [name for name in schema.features if name not in selected]:
        models = {
            name: equations.least_squares(only=[*selected, name]) for name in candidates
        }
        best_feature = select_lowest_error(
            {name: compute_rmse(train_moments, model) for name, model in models.items()}
        )
        selected.append(best_feature)
        steps.append(
            (
                len(selected),
                best_feature,
                compute_rmse(train_moments, models[best_feature]),
                compute_rmse(test_moments, models[best_feature]),
            )
        )
    return create_small_dataframe(
        df.sparkSession,
        steps,
        "round_no int, feature string, train_rmse double, test_rmse double",
    )


def backtest_weekly(
    df: DataFrame, schema: RecordSchema, happened: str, arrived: str, min_rows: int = 50
) -> DataFrame:
    """Run an expanding-window backtest and return error metrics per UTC week.

    Each model is trained on rows whose event time (``happened``) and arrival time (``arrived``) precede the week.
    Weeks with fewer than ``min_rows`` training rows are omitted. Metrics are null if a feature had no values yet.
    """
    dated_df = df.filter(F.col(happened).isNotNull()).select(
        utc_week(F.col(happened)).alias("week_start"),
        utc_week(F.greatest(happened, arrived)).alias("week_known"),
        *schema.numbers,
    )
    with for_many_passes(dated_df) as weekly_df:
        weekly_moments = compute_moments_by_key(weekly_df, schema, "week_known")
        weeks = [
            week
            for (week,) in collect_bounded(
                weekly_df.select("week_start").distinct(), MAX_GROUPS, "weeks"
            )
        ]
        train_moments = {
            week: merge_moments(
                (
                    moments
                    for (week_known,), moments in weekly_moments.items()
                    if week_known < week
                ),
                schema,
            )
            for week in weeks
        }
        models = {
            week: fit_moments(moments)
            for week, moments in train_moments.items()
            if can_fit(moments)
        }
        scored_df = predict_by_key(weekly_df, "week_start", models)
        test_results = sorted(
            error_report(
                scored_df, schema.label, "week_start", names=("mae", "rmse")
            ).collect()
        )
    return create_small_dataframe(
        df.sparkSession,
        [
            (week, train_moments[week].count, *metrics)
            for week, *metrics in test_results
            if train_moments[week].count >= min_rows
        ],
        "week_start date, n_train long, n_test long, mae double, rmse double",
    )


def _compute_split_moments(
    df: DataFrame, schema: RecordSchema, key: Column, boundaries: Sequence[int]
) -> list[Moments]:
    """Return moments for each of the ``len(boundaries) + 1`` hash bucket ranges. Upper boundaries are exclusive."""
    if list(boundaries) != sorted(boundaries):
        raise InvalidInput(f"the bucket borders {boundaries} do not rise")
    bucketed_df = df.withColumn("bucket", hash_bucket(key)).withColumn(
        "slice", count_true(F.col("bucket") >= boundary for boundary in boundaries)
    )
    split_moments = compute_moments_by_key(bucketed_df, schema, "slice")
    return [
        split_moments.get((i,), Moments.empty(schema))
        for i in range(len(boundaries) + 1)
    ]
