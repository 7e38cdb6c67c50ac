"""Streaming jobs that run until the recorded feed is drained. Each function returns its job's output.

All jobs read the table in place through Spark's file source. The source's micro-batch boundaries
affect only the two jobs that report per batch.
"""

from __future__ import annotations

import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.jobs import train_then_score
from pricewright.models.least_squares import can_fit
from pricewright.models.linear import INTERCEPT
from pricewright.models.scoring import PREDICTION
from pricewright.operators.lines import LINE, encode_lines
from pricewright.plans.tables import PRICE, Tables
from pricewright.plans.workspace import Workspace
from pricewright.schema import LAPTOP
from pricewright.sources.model_table import newest_model
from pricewright.sources.streams import (
    MESSAGE_ID,
    RECEIVED_AT,
    SENT_AT,
    read_line_stream,
)
from pricewright.sources.tables import write_table
from pricewright.sources.text_files import write_line_files
from pricewright.streaming import learning, monitoring, scoring
from pricewright.streaming.archive import RECEIVED_DAY, start_archiving
from pricewright.streaming.latest import (
    open_latest_offers_table,
    start_upserting_offers,
)
from pricewright.streaming.matching import PriceMatchingJob
from pricewright.streaming.progressive import PERIOD_START, ProgressiveScoringJob
from pricewright.streaming.taps import DeadLetterStore, with_preview
from pricewright.support.frames import create_small_dataframe

SCORED_SCHEMA = "message_id long, price double, prediction double"
LEARNING_PERIOD = timedelta(days=1)


def train_then_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline: train and evaluate on the CSV files, then score every feed line."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "train-then-score")
    history_split = tables.split_csv_records()
    lines_df = tables.feed_stream()
    write_report = functools.partial(write_table, path=workspace.path("evaluation"))
    train_then_score(
        history_split,
        lines_df,
        LAPTOP,
        workspace.sink("predictions"),
        workspace.until_drained,
        write_report,
    ).awaitTermination()
    return workspace.all_batches("predictions", SCORED_SCHEMA)


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feed line with the latest stored model, including duplicate, blank and unpriced lines."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "score")
    lines_df = tables.feed_stream()
    model = tables.newest_model()
    scoring.start_scoring(
        lines_df, model, LAPTOP, workspace.sink("predictions"), workspace.until_drained
    ).awaitTermination()
    return workspace.all_batches("predictions", SCORED_SCHEMA)


def score_exported_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export the training records as text files and score them as a stream, exercising the full line round trip."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "score-export")
    write_line_files(
        encode_lines(tables.history_records(), LAPTOP), workspace.path("lines")
    )
    lines_df = read_line_stream(spark, "text", workspace.path("lines"))
    model = tables.newest_model()
    scoring.start_scoring(
        lines_df, model, LAPTOP, workspace.sink("predictions"), workspace.until_drained
    ).awaitTermination()
    return workspace.all_batches("predictions", "price double, prediction double")


def score_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Score the lower half of the message id range, restart to score the rest, and count writes per message."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "restart")
    min_id, max_id = (
        tables.feed_lines().agg(F.min(MESSAGE_ID), F.max(MESSAGE_ID)).fillna(0).first()
    )
    is_first_half = F.col(MESSAGE_ID) <= (min_id + max_id) // 2

    # The remaining lines use a separate source that is empty on the first run, since no data file matches "_*".
    for glob_pattern in ("_*", "*"):
        remaining_df = tables.feed_stream(pathGlobFilter=glob_pattern).filter(
            ~is_first_half.eqNullSafe(True)
        )
        lines_df = tables.feed_stream().filter(is_first_half).union(remaining_df)
        model = scoring.get_or_pin_model(
            spark, workspace.until_drained, tables.newest_model
        )
        scoring.start_scoring(
            lines_df,
            model,
            LAPTOP,
            workspace.sink("predictions"),
            workspace.until_drained,
        ).awaitTermination()
    output_df = workspace.all_batches("predictions", SCORED_SCHEMA)
    return output_df.groupBy(MESSAGE_ID, PRICE, PREDICTION).agg(
        F.count("*").alias("n_written")
    )


def stream_batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Write all predictions and return a preview of up to five prices and predictions per non-empty batch."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "preview")
    lines_df = tables.feed_stream()
    model = tables.newest_model()
    sink = with_preview(
        workspace.sink("predictions"),
        [MESSAGE_ID, PRICE, PREDICTION],
        viewer=workspace.sink("previews"),
    )
    scoring.start_scoring(
        lines_df, model, LAPTOP, sink, workspace.until_drained
    ).awaitTermination()
    return workspace.all_batches("previews", f"batch_id long, {SCORED_SCHEMA}")


def stream_skip_failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feed, skipping failed batches. Return each batch's status, plus error and three lines on failure."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "skip-failed")
    lines_df = tables.feed_stream()
    model = tables.newest_model()
    dead_letters = DeadLetterStore(spark, workspace.path("failed"))
    sink = workspace.sink("predictions")
    scoring.start_scoring(
        lines_df, model, LAPTOP, sink, workspace.until_drained, dead_letters
    ).awaitTermination()

    output_df = workspace.all_batches("predictions", "message_id long, batch_id long")
    scored_df = output_df.groupBy("batch_id").agg(
        F.lit("scored").alias("status"), F.count("*").alias("n_lines")
    )
    sample_text = F.array_join("sample_lines", "\n")
    failed_df = dead_letters.reports().withColumns(
        {"status": F.lit("failed"), "sample_lines": sample_text}
    )
    return scored_df.unionByName(failed_df, allowMissingColumns=True)


def stream_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every raw feed row, partitioned by day received, and read the archive back."""
    lines_df = Tables(spark, folder).feed_stream(SENT_AT, RECEIVED_AT)
    workspace = Workspace(spark, "archive")
    start_archiving(
        lines_df, workspace.path("archive"), workspace.until_drained
    ).awaitTermination()
    archive_df = spark.read.schema(
        StructType(list(lines_df.schema)).add(RECEIVED_DAY, "date")
    ).parquet(workspace.path("archive"))
    return archive_df.select(MESSAGE_ID, SENT_AT, RECEIVED_AT, RECEIVED_DAY, LINE)


def stream_quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Score well-formed lines, quarantine malformed ones with a reason, and return the union of both outputs."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "quarantine")
    lines_df = tables.feed_stream()
    model = tables.newest_model()
    sinks = workspace.sink("predictions"), workspace.sink("quarantine")
    scoring.start_scoring_with_quarantine(
        lines_df, model, LAPTOP, *sinks, workspace.until_drained
    ).awaitTermination()
    scored_df = workspace.all_batches(
        "predictions", "message_id long, status string, prediction double"
    )
    quarantined_df = workspace.all_batches(
        "quarantine", "message_id long, status string"
    )
    return scored_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_score_once(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered messages and return one prediction per message."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "score-once")
    lines_df = tables.feed_stream()
    model = tables.newest_model()
    scoring.start_deduplicated_scoring(
        lines_df, model, LAPTOP, workspace.sink("predictions"), workspace.until_drained
    ).awaitTermination()
    return workspace.all_batches("predictions", SCORED_SCHEMA)


def stream_model_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Score each line with the model active when it arrived; lines that predate the first deployment get nulls."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "rollover")
    lines_df = tables.feed_stream(RECEIVED_AT)
    models_path = tables.path("price_models")
    sink = workspace.sink("predictions")
    scoring.start_scoring_with_rollover(
        lines_df, models_path, LAPTOP, sink, workspace.until_drained
    ).awaitTermination()
    return workspace.all_batches(
        "predictions", "message_id long, model_id long, price double, prediction double"
    )


def stream_upsert_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each configuration's latest asking and predicted price into a table and return its contents."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "latest-price")
    lines_df = tables.feed_stream(SENT_AT)
    model = tables.newest_model()
    offers_table = open_latest_offers_table(spark, workspace.path("offers"), LAPTOP)
    start_upserting_offers(
        lines_df, model, LAPTOP, offers_table, workspace.until_drained
    ).awaitTermination()
    return offers_table.read()


def stream_running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard metrics cumulatively over all usable lines and return the final report."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "running-metrics")
    report_df = monitoring.compute_running_metrics(
        tables.feed_stream(), tables.newest_model(), LAPTOP
    )
    monitoring.start_report(
        report_df, workspace.path("reports"), workspace.until_drained
    ).awaitTermination()
    return workspace.last_batch("reports", report_df.schema)


def stream_feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor feature drift from the latest model's training means over sliding 24-hour windows."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "feature-shift")
    report_df = monitoring.compute_feature_shift(
        tables.feed_stream(SENT_AT), tables.newest_model().preparation, LAPTOP
    )
    monitoring.start_report(
        report_df, workspace.path("reports"), workspace.until_drained
    ).awaitTermination()
    return workspace.last_batch("reports", report_df.schema)


def stream_hourly_error(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the error per hourly event-time window, over deduplicated messages that are at most an hour late."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "hourly-error")
    lines_df = tables.feed_stream(SENT_AT, RECEIVED_AT)
    model = tables.newest_model()
    monitoring.start_hourly_error(
        lines_df, model, LAPTOP, workspace.path("reports"), workspace.until_drained
    ).awaitTermination()
    return workspace.last_batch(
        "reports",
        "window_start timestamp, n_lines long, bias double, mae double, rmse double",
    )


def stream_refit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train incrementally on the feed and return the final unstandardized coefficients (null if no model is fitted)."""
    workspace = Workspace(spark, "refit")
    learner = learning.IncrementalLearner(spark, workspace.path("learned"), LAPTOP)
    learning.start_learning(
        Tables(spark, folder).feed_stream(), learner, workspace.until_drained
    ).awaitTermination()

    moments = learner.moments()
    terms = [*LAPTOP.features, INTERCEPT]
    coefs = [None] * len(terms)
    if can_fit(moments):
        model = newest_model(spark, learner.models_path).model
        coefs = [*model.unit_coefs, model.unit_intercept]
    rows = [(term, coef, moments.count) for term, coef in zip(terms, coefs)]
    return create_small_dataframe(spark, rows, "term string, coef double, n_train long")


def stream_score_then_learn(spark: SparkSession, folder: str) -> DataFrame:
    """Score each UTC day's arrivals with a model fitted on earlier days, then train on them. Return daily errors."""
    lines_df = Tables(spark, folder).feed_stream(RECEIVED_AT)
    workspace = Workspace(spark, "score-then-learn")
    job = ProgressiveScoringJob(
        lines_df, LAPTOP, workspace.path("learned"), LEARNING_PERIOD
    )
    job.start(workspace.until_drained).awaitTermination()
    return job.errors().orderBy(PERIOD_START)


def stream_match_later_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Score unpriced lines and join each to the next price received for its configuration within a week."""
    tables = Tables(spark, folder)
    workspace = Workspace(spark, "match-prices")
    job = PriceMatchingJob(
        tables.feed_stream(RECEIVED_AT),
        tables.newest_model(),
        LAPTOP,
        workspace.path("matching"),
    )
    job.start(workspace.sink("predictions"), workspace.until_drained).awaitTermination()
    return job.read()
