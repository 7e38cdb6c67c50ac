"""Streaming price predictions for incoming lines.

Scored rows keep their passthrough columns, such as the message id, and add the label parsed from the
line and ``prediction``. Models and columns are validated before a query starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.models.linear import LinearModel
from pricewright.models.scoring import MODEL_ID, PREDICTION, predict
from pricewright.operators.lines import (
    LINE,
    STATUS,
    WELL_FORMED,
    classify_lines,
    parse_lines,
)
from pricewright.schema import RecordSchema, require_columns
from pricewright.sources.model_table import (
    has_models,
    newest_model,
    predict_with_deployed_models,
    save_model,
)
from pricewright.sources.streams import MESSAGE_ID, RECEIVED_AT
from pricewright.streaming.copies import start_deduplicated_stream
from pricewright.streaming.runner import Sink, StreamRun, skip_empty_batches
from pricewright.streaming.taps import DeadLetterStore
from pricewright.support.frames import cached


def score_lines(
    lines: DataFrame, model: LinearModel, schema: RecordSchema
) -> DataFrame:
    """Score a table or stream of lines. Missing features are imputed, so even a blank line gets a prediction."""
    return predict(parse_lines(lines, schema), model).select(
        *_passthrough_columns(lines), schema.label, PREDICTION
    )


def start_scoring(
    lines: DataFrame,
    model: LinearModel,
    schema: RecordSchema,
    sink: Sink,
    run: StreamRun,
    failures: DeadLetterStore | None = None,
) -> StreamingQuery:
    """Score every line with a fixed model and write each non-empty batch to the sink.

    By default, an error fails the query so that a restart retries the batch. If ``failures`` is given,
    the batch and an error report go to that dead-letter store instead, and the query continues.
    """
    scored_df = score_lines(lines, model, schema)
    if failures is None:
        return run.feed(scored_df, skip_empty_batches(sink))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(score_lines(batch_df, model, schema), batch_id)

    return run.feed(lines, skip_empty_batches(failures.guard(score_batch)))


def get_or_pin_model(
    spark: SparkSession, run: StreamRun, choose: Callable[[], LinearModel]
) -> LinearModel:
    """Return the run's model, pinning it on first start so that a restart never mixes models in one output."""
    path = f"{run.checkpoint}/model"
    if has_models(spark, path):
        return newest_model(spark, path).model
    model = choose()
    save_model(spark, model, path)
    return model


def start_deduplicated_scoring(
    lines: DataFrame,
    model: LinearModel,
    schema: RecordSchema,
    sink: Sink,
    run: StreamRun,
) -> StreamingQuery:
    """Write one prediction per message id to the sink, no matter how late duplicates arrive."""
    return start_deduplicated_stream(
        score_lines(lines, model, schema), [MESSAGE_ID], sink, run
    )


def start_scoring_with_quarantine(
    lines: DataFrame,
    model: LinearModel,
    schema: RecordSchema,
    sink: Sink,
    quarantine: Sink,
    run: StreamRun,
) -> StreamingQuery:
    """Score the well-formed lines and route the rest to ``quarantine`` unchanged, with their ``status``."""
    is_well_formed = F.col(STATUS) == WELL_FORMED
    classified_df = predict(classify_lines(lines, schema), model).select(
        *_passthrough_columns(lines),
        STATUS,
        schema.label,
        PREDICTION,
        F.when(~is_well_formed, F.col(LINE)).alias(LINE),
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sink(batch_df.filter(is_well_formed).drop(LINE), batch_id)
            quarantine(
                batch_df.filter(~is_well_formed).drop(schema.label, PREDICTION),
                batch_id,
            )

    return run.feed(classified_df, route_batch)


def start_scoring_with_rollover(
    lines: DataFrame, models_path: str, schema: RecordSchema, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Score each line with the model that was active when it was received, and include the model id.

    Each batch looks up the models for its own time range, so new deployments take effect without a restart.
    """
    spark = lines.sparkSession
    require_columns(lines, [RECEIVED_AT])
    parsed_df = parse_lines(lines, schema).select(
        *_passthrough_columns(lines), *schema.typed_names
    )
    require_columns(parsed_df, newest_model(spark, models_path).model.features)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = predict_with_deployed_models(batch_df, models_path, RECEIVED_AT)
        sink(
            scored_df.select(
                *_passthrough_columns(lines), MODEL_ID, schema.label, PREDICTION
            ),
            batch_id,
        )

    return run.feed(parsed_df, skip_empty_batches(score_batch))


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != LINE]
