"""Conformal prediction intervals and bootstrap confidence intervals for mean absolute error."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.models.least_squares import fit_linear
from pricewright.models.scoring import MODEL_ID, PREDICTION, StoredModel, predict
from pricewright.operators.ranks import quantile_rank, values_at_ranks
from pricewright.operators.splitting import SEED, hash_bucket
from pricewright.schema import RecordSchema, require_columns
from pricewright.support.frames import cached, create_small_dataframe

# These sizes keep the Monte Carlo error of the interval bounds to about a tenth of a standard error.
BOOTSTRAP_BLOCKS = 8192
BOOTSTRAP_RESAMPLES = 2000


def conformal_margin(
    scored_df: DataFrame, label: str, coverage_percent: int = 90
) -> float | None:
    """Return the interval half-width for the target coverage from held-out rows, or None for empty input.

    The margin is an exact order statistic of the absolute errors (split conformal prediction; Lei et al., 2018).
    Coverage assumes new rows are exchangeable with the held-out rows.
    """

    def conformal_rank(n_rows: int) -> list[int]:
        return [min(n_rows, quantile_rank(n_rows + 1, coverage_percent, 100))]

    with cached(
        scored_df.select(F.abs(F.col(label) - F.col(PREDICTION)).alias("error"))
    ) as errors_df:
        order_stats = values_at_ranks(errors_df, ["error"], conformal_rank)[
            "error"
        ].found
    return order_stats[0].value if order_stats else None


def predict_with_intervals(
    df: DataFrame,
    schema: RecordSchema,
    key: Column,
    boundaries: tuple[int, int] = (60, 80),
    coverage_percent: int = 90,
) -> DataFrame:
    """Split hash buckets at ``boundaries`` into train, calibration and test sets; score the test set with intervals."""
    bucket, (calibration_start, test_start) = hash_bucket(key), boundaries
    model = fit_linear(df.filter(bucket < calibration_start), schema)
    # Use isin because comparing against both boundaries would compute the hash twice.
    calibration_df = df.filter(bucket.isin(*range(calibration_start, test_start)))
    margin = F.lit(
        conformal_margin(predict(calibration_df, model), schema.label, coverage_percent)
    )
    return predict(df.filter(bucket >= test_start), model).withColumns(
        {
            "lower_bound": F.col(PREDICTION) - margin,
            "upper_bound": F.col(PREDICTION) + margin,
        }
    )


def bootstrap_mae(
    df: DataFrame,
    models: Sequence[StoredModel],
    label: str,
    id_col: str,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return each model's exact MAE and percentile bootstrap interval. Bounds are null with fewer than two rows.

    Rows are hashed into blocks by unique ID, errors are summed per block, and the blocks are resampled
    with replacement. This gives the same sampling variance as resampling individual rows, but needs only
    one pass over the data. All models are evaluated on the same resamples.
    """
    require_columns(df, {name for stored in models for name in stored.model.features})
    error_sums = [
        F.sum(F.abs(F.col(label) - stored.model.prediction())).alias(
            f"model {stored.model_id}"
        )
        for stored in models
    ]
    block_id = F.pmod(F.xxhash64(F.lit(seed), id_col), BOOTSTRAP_BLOCKS).alias("block")
    arrow_table = (
        df.groupBy(block_id)
        .agg(F.count("*"), *error_sums)
        .toArrow()
        .sort_by("block")
        .drop_columns("block")
    )
    blocks = np.column_stack([column.to_numpy() for column in arrow_table.columns])

    n_rows = int(blocks[:, 0].sum())
    nulls = [None] * len(models)
    maes = blocks[:, 1:].sum(axis=0) / n_rows if n_rows else nulls
    lower_bounds, upper_bounds = nulls, nulls
    if n_rows >= 2:
        lower_bounds, upper_bounds = np.quantile(
            _resampled_means(blocks, seed),
            [(1 - confidence) / 2, (1 + confidence) / 2],
            axis=0,
        )
        lower_bounds, upper_bounds = np.minimum(lower_bounds, maes), np.maximum(
            upper_bounds, maes
        )
    return create_small_dataframe(
        df.sparkSession,
        [
            (stored.model_id, n_rows, *values)
            for stored, *values in zip(models, maes, lower_bounds, upper_bounds)
        ],
        f"{MODEL_ID} long, n_rows long, mae double, mae_low double, mae_high double",
    )


def _resampled_means(blocks: np.ndarray, seed: int) -> np.ndarray:
    """Return the means of each bootstrap resample. Each block holds a row count followed by sums."""
    rng = np.random.default_rng(seed)
    n_blocks = len(blocks)
    resample_weights = (
        np.bincount(rng.integers(n_blocks, size=n_blocks), minlength=n_blocks)
        for _ in range(BOOTSTRAP_RESAMPLES)
    )
    totals = np.array([weights @ blocks for weights in resample_weights])
    return totals[:, 1:] / totals[:, :1]
