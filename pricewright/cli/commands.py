"""CLI command handlers. Each returns the streaming query it starts, if any. Docstrings are used as help text."""

from __future__ import annotations

import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricewright import jobs
from pricewright.errors import InvalidInput
from pricewright.models.linear import LinearModel
from pricewright.models.scoring import PREDICTION
from pricewright.models.training import staged_training
from pricewright.operators.lines import encode_lines
from pricewright.operators.splitting import (
    Split,
    content_key,
    keyed_split,
    random_split,
)
from pricewright.plans.catalog import all_queries
from pricewright.schema import LAPTOP, RecordSchema
from pricewright.sources.model_table import newest_model, save_model
from pricewright.sources.streams import read_line_stream, with_arrival_time
from pricewright.sources.tables import read_table, write_table
from pricewright.sources.text_files import read_csv_files, write_line_files
from pricewright.streaming import monitoring, scoring
from pricewright.streaming.archive import start_archiving
from pricewright.streaming.latest import (
    open_latest_offers_table,
    start_upserting_offers,
)
from pricewright.streaming.learning import IncrementalLearner, start_learning
from pricewright.streaming.runner import Sink, StreamRun, folder_sink
from pricewright.streaming.taps import DeadLetterStore, with_preview


def run(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Train and evaluate on historical CSV data, then score a stream of lines with the frozen model."""
    split = _split_history(spark, args)
    lines = _lines(spark, args)
    sink = _build_sink(spark, args)
    return jobs.train_then_score(
        split,
        lines,
        _schema(args),
        sink,
        _build_stream_run(args),
        _print_row,
        _build_failed_batch_store(spark, args),
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate on historical CSV data, then save the model to a model table."""
    with staged_training(_split_history(spark, args), _schema(args)) as training:
        if args.unless_worse:
            model_id = jobs.save_unless_worse(training, _schema(args), args.models)
        else:
            model_id = save_model(spark, training.model, args.models)
        _print_row(training.report, model_id=model_id)


def stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score a stream of lines. By default, the latest model is pinned when the stream first starts."""
    lines = _lines(spark, args)
    schema = _schema(args)
    sink = _build_sink(spark, args)
    if args.follow_models:
        return scoring.start_scoring_with_rollover(
            with_arrival_time(lines), args.models, schema, sink, _build_stream_run(args)
        )
    model = _load_pinned_model(spark, args)
    if args.once:
        return scoring.start_deduplicated_scoring(
            lines, model, schema, sink, _build_stream_run(args)
        )
    if args.quarantine:
        quarantine_sink = folder_sink(spark, args.quarantine)
        return scoring.start_scoring_with_quarantine(
            lines, model, schema, sink, quarantine_sink, _build_stream_run(args)
        )
    return scoring.start_scoring(
        lines,
        model,
        schema,
        sink,
        _build_stream_run(args),
        _build_failed_batch_store(spark, args),
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score every row of a typed table with the latest model."""
    write_table(
        jobs.score_table(read_table(spark, args.table), args.models), args.output
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load historical CSV data into a typed table."""
    jobs.load_history(
        _read_history(spark, args), _schema(args), args.output, args.strict
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Append historical CSV records as headerless lines to a directory that can serve as a streaming source."""
    write_line_files(
        encode_lines(_read_history(spark, args), _schema(args)),
        args.output,
        append=True,
    )


def archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive every raw line of a stream, partitioned by day."""
    return start_archiving(
        with_arrival_time(_lines(spark, args)), args.output, _build_stream_run(args)
    )


def monitor(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Monitor a stream's cumulative error metrics, hourly error or feature drift."""
    lines = _lines(spark, args)
    model = _load_pinned_model(spark, args)
    schema = _schema(args)
    if args.report == "hourly":
        return monitoring.start_hourly_error(
            lines, model, schema, args.output, _build_stream_run(args)
        )
    if args.report == "shift":
        report = monitoring.compute_feature_shift(lines, model.preparation, schema)
    else:
        report = monitoring.compute_running_metrics(lines, model, schema)
    return monitoring.start_report(report, args.output, _build_stream_run(args))


def learn(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Train incrementally on a stream's labeled lines, writing a model table to the output's "models" subdirectory."""
    return start_learning(
        _lines(spark, args),
        IncrementalLearner(spark, args.output, _schema(args)),
        _build_stream_run(args),
    )


def merge(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert a stream into a table of the latest asking and predicted price per configuration."""
    lines = _lines(spark, args)
    model = _load_pinned_model(spark, args)
    schema = _schema(args)
    return start_upserting_offers(
        lines,
        model,
        schema,
        open_latest_offers_table(spark, args.output, schema),
        _build_stream_run(args),
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables, and show the first rows or write the full result."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=60)


def _schema(args: Namespace) -> RecordSchema:
    if args.fields and not (args.features and args.label):
        raise InvalidInput("--fields needs --features and --label")
    fields = StructType.fromDDL(args.fields) if args.fields else LAPTOP.fields
    return RecordSchema(
        fields, tuple(args.features or LAPTOP.features), args.label or LAPTOP.label
    )


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_csv_files(spark, args.history, _schema(args))


def _split_history(spark: SparkSession, args: Namespace) -> Split:
    if args.split == "random":
        return random_split(_read_history(spark, args), args.train_percent, args.seed)
    return keyed_split(
        _read_history(spark, args),
        content_key(_schema(args)),
        args.train_percent,
        args.seed,
    )


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_line_stream(spark, args.source, args.lines, **dict(args.option))


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval, args.drain)


def _load_pinned_model(spark: SparkSession, args: Namespace) -> LinearModel:
    return scoring.get_or_pin_model(
        spark, _build_stream_run(args), lambda: newest_model(spark, args.models).model
    )


def _build_sink(spark: SparkSession, args: Namespace) -> Sink:
    sink = folder_sink(spark, args.output)
    return (
        with_preview(sink, [_schema(args).label, PREDICTION]) if args.preview else sink
    )


def _build_failed_batch_store(
    spark: SparkSession, args: Namespace
) -> DeadLetterStore | None:
    return DeadLetterStore(spark, args.failed_batches) if args.failed_batches else None


def _print_row(report: DataFrame, **more: object) -> None:
    print(json.dumps({**more, **report.first().asDict()}))
