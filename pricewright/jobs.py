"""End-to-end jobs that turn raw input into persisted output. These are the entry points for a scheduler."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.evaluation.reports import compare_models
from pricewright.models.least_squares import fit_linear
from pricewright.models.linear import LinearModel
from pricewright.models.scoring import MODEL_ID, PREDICTION, StoredModel, predict
from pricewright.models.training import TrainingResult, staged_training
from pricewright.operators.casting import cast_records
from pricewright.operators.cleaning import filter_usable_rows
from pricewright.operators.splitting import Split
from pricewright.schema import RecordSchema
from pricewright.sources.model_table import has_models, newest_model, save_model
from pricewright.sources.tables import write_table
from pricewright.streaming.runner import Sink, StreamRun
from pricewright.streaming.scoring import get_or_pin_model, start_scoring
from pricewright.streaming.taps import DeadLetterStore

log = logging.getLogger(__name__)


def load_history(
    raw_df: DataFrame, schema: RecordSchema, table_path: str, strict: bool = False
) -> None:
    """Cast raw text records to the schema and overwrite the table with them. The load is idempotent."""
    write_table(cast_records(raw_df, schema, strict), table_path)


def train_and_save(raw_split: Split, schema: RecordSchema, models_path: str) -> int:
    """Fit a model on the usable training records, append it to the model table and return its id."""
    model = fit_linear(
        filter_usable_rows(cast_records(raw_split.train, schema), schema), schema
    )
    return save_model(raw_split.rows.sparkSession, model, models_path)


def compare_with_challenger(
    training: TrainingResult, schema: RecordSchema, models_path: str
) -> DataFrame:
    """Return metrics for the latest stored model and the challenger (flagged ``is_new``) on the same test set."""
    champion = newest_model(training.test.sparkSession, models_path)
    challenger = StoredModel(champion.model_id + 1, datetime.now(UTC), training.model)
    metrics_df = compare_models(training.test, [champion, challenger], schema.label)
    return metrics_df.withColumn("is_new", F.col(MODEL_ID) == challenger.model_id)


def save_unless_worse(
    training: TrainingResult, schema: RecordSchema, models_path: str
) -> int | None:
    """Save a trained model and return its id, or return None if the latest stored model has a lower test RMSE.

    This prevents automated retraining on too little history from replacing a good model.
    """
    spark = training.test.sparkSession
    if has_models(spark, models_path):
        best = (
            compare_with_challenger(training, schema, models_path)
            .filter("is_best")
            .first()
        )
        if not best.is_new:
            return None
    return save_model(spark, training.model, models_path)


def score_table(
    df: DataFrame, models_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score with the latest model. Return the ``keep`` columns (all by default), ``model_id`` and ``prediction``."""
    latest = newest_model(df.sparkSession, models_path)
    model_id = F.lit(latest.model_id).cast("long").alias(MODEL_ID)
    return predict(df, latest.model).select(
        *(df.columns if keep is None else keep), model_id, PREDICTION
    )


def log_evaluation(evaluation: DataFrame) -> None:
    """Log the record counts and test error metrics of a training run."""
    log.info("held-out evaluation: %s", evaluation.first().asDict())


def train_then_score(
    raw_split: Split,
    lines: DataFrame,
    schema: RecordSchema,
    sink: Sink,
    run: StreamRun,
    report_fn: Callable[[DataFrame], None] = log_evaluation,
    dead_letter_store: DeadLetterStore | None = None,
) -> StreamingQuery:
    """Train on a split of raw text records, report the evaluation, and start scoring a stream with the pinned model.

    The stream does not start if the train or test set is empty or fitting fails. Evaluation failures are only
    logged, since they do not affect the model. A run that resumes from its checkpoint skips training.
    """

    def train_model() -> LinearModel:
        with staged_training(raw_split, schema) as training:
            try:
                report_fn(training.report)
            except Exception:
                log.exception("the model could not be evaluated")
        return training.model

    return start_scoring(
        lines,
        get_or_pin_model(lines.sparkSession, run, train_model),
        schema,
        sink,
        run,
        dead_letter_store,
    )
