"""Training job: fit a model on raw text records and evaluate it on the test set."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricewright.functions.columns import all_of, alias_columns
from pricewright.functions.metrics import error_metrics
from pricewright.functions.numbers import is_finite, is_missing
from pricewright.models.least_squares import fit_linear
from pricewright.models.linear import LinearModel
from pricewright.operators.casting import cast_records
from pricewright.operators.cleaning import (
    is_usable,
    require_non_empty,
    filter_usable_rows,
)
from pricewright.operators.splitting import IS_TRAIN, Split
from pricewright.schema import RecordSchema
from pricewright.support.folders import Scratch, materialize
from pricewright.support.frames import create_small_dataframe


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, the usable test rows, and a one-row report of record counts and test error metrics."""

    model: LinearModel
    test: DataFrame
    report: DataFrame


def stage_typed_records(raw: Split, schema: RecordSchema, *keys: str) -> DataFrame:
    """Materialize the keys, split flag and numeric columns so that later passes skip parsing and splitting."""
    return materialize(
        cast_records(raw.rows, schema).select(*keys, IS_TRAIN, *schema.numbers),
        "typed-records",
    )


@contextmanager
def staged_training(raw: Split, schema: RecordSchema) -> Iterator[TrainingResult]:
    """Cast the raw split, stage it in a scratch table, and fit a model on its usable training rows.

    The test rows and the lazy report read only the test partition of that table, which is deleted when the
    context exits. Raises ``NotEnoughData`` if either split has no usable rows or a feature has no training values.
    """
    observation = Observation()
    typed_df = cast_records(raw.rows, schema).select(IS_TRAIN, *schema.numbers)
    observed_df = typed_df.observe(
        observation, F.count("*").alias("n_read"), *alias_columns(_split_counts(schema))
    )
    with Scratch(raw.rows.sparkSession, "typed-records") as scratch:
        usable = Split(filter_usable_rows(scratch.table(observed_df, IS_TRAIN), schema))
        model = fit_linear(usable.train, schema)
        require_non_empty(usable.test, "no row is left to test on")
        totals = {
            name: F.lit(count).cast("long") for name, count in observation.get.items()
        }
        report_df = usable.test.agg(
            *alias_columns(totals),
            *error_metrics(F.col(schema.label), model.prediction()),
        )
        yield TrainingResult(model, usable.test, report_df)


def train_and_evaluate(raw: Split, schema: RecordSchema) -> TrainingResult:
    """Run ``staged_training`` and collect its report. Test rows are read from the input, not the scratch table."""
    with staged_training(raw, schema) as result:
        report_df = create_small_dataframe(
            raw.rows.sparkSession, result.report.collect(), result.report.schema
        )
    return TrainingResult(
        result.model,
        filter_usable_rows(cast_records(raw.test, schema), schema),
        report_df,
    )


def check_training_readiness(raw: Split, schema: RecordSchema) -> DataFrame:
    """Count the records left after each preprocessing step and report whether training can run, in one pass."""
    counts = _split_counts(schema)
    is_usable_train = is_usable(schema) & F.col(IS_TRAIN)
    features_have_values = all_of(
        F.count_if(is_usable_train & is_finite(F.col(name))) > 0
        for name in schema.features
    )
    return cast_records(raw.rows, schema).agg(
        F.count("*").alias("n_read"),
        F.count_if(~is_missing(F.col(schema.label))).alias("n_priced"),
        *alias_columns(counts),
        (features_have_values & (counts["n_test"] > 0)).alias("can_train"),
    )


def _split_counts(schema: RecordSchema) -> dict[str, Column]:
    usable = is_usable(schema)
    is_train = F.col(IS_TRAIN)
    return {
        "n_kept": F.count_if(usable),
        "n_train": F.count_if(usable & is_train),
        "n_test": F.count_if(usable & ~is_train),
    }
