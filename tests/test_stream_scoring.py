"""Test the scoring streams across batches, crashes and restarts. All input lines and failures are synthetic."""

import dataclasses
import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pricewright import InvalidInput, RecordSchema
from pricewright.sources.model_table import save_model
from pricewright.sources.streams import read_line_stream
from pricewright.streaming import scoring
from pricewright.streaming.archive import start_archiving
from pricewright.streaming.runner import StreamRun
from pricewright.streaming.taps import DeadLetterStore, with_preview
from tests.fixtures import FLAT_SCHEMA, BASE_TIME, make_message, make_rent_model
from tests.helpers import assert_same_rows, to_tuples

MODEL = make_rent_model()


def make_offer_messages(*ids):
    """Build messages whose prediction is 100 times their ID."""
    return [make_message(message_id, f"A,{message_id},0,1") for message_id in ids]


def read_output(feed, schema="message_id long, prediction double", name="output"):
    return (
        feed.batches(name)
        .read_all(schema)
        .select(*[column.split()[0] for column in schema.split(",")])
    )


def make_batch_collector(collected):
    return lambda batch_df, batch_id: collected.append(
        (batch_id, sorted(row[0] for row in batch_df.collect()))
    )


def test_sink_receives_only_non_empty_batches_with_their_ids(feed):
    collected = []
    for messages in (make_offer_messages(1, 2), [], make_offer_messages(3)):
        feed.send(*messages)
        scoring.start_scoring(
            feed.lines(), MODEL, FLAT_SCHEMA, make_batch_collector(collected), feed.run
        ).awaitTermination()
    assert collected == [(0, [1, 2]), (2, [3])]


def test_stream_triggers_every_fifteen_seconds_until_stopped(feed):
    feed.send(*make_offer_messages(1))
    query = scoring.start_scoring(
        feed.lines(),
        MODEL,
        FLAT_SCHEMA,
        feed.sink(),
        StreamRun(feed.path("checkpoint")),
    )
    assert query._jsq.streamingQuery().trigger().intervalMs() == 15_000
    assert not query.awaitTermination(1)


def test_scores_lines_from_text_file_source(spark, feed, tmp_path):
    (tmp_path / "lines.txt").write_text("A,1,10,7\n\nB,nan,inf,nan\r\n")
    (tmp_path / "other.txt").write_text("A,9,9,9\n")
    lines_df = read_line_stream(spark, "text", str(tmp_path / "lines.txt"))
    scoring.start_scoring(
        lines_df, MODEL, FLAT_SCHEMA, feed.sink(), feed.run
    ).awaitTermination()
    expected = [(7.0, 200.0), (None, 700.0), (math.nan, math.inf)]
    assert_same_rows(read_output(feed, "rent double, prediction double"), expected)


def test_other_sources_receive_options_and_preserve_extra_columns(spark, feed):
    lines_df = read_line_stream(spark, "rate-micro-batch", rowsPerBatch="3")
    assert scoring.score_lines(lines_df, MODEL, FLAT_SCHEMA).columns == [
        "timestamp",
        "rent",
        "prediction",
    ]
    scoring.start_scoring(
        lines_df, MODEL, FLAT_SCHEMA, feed.sink(), feed.run
    ).awaitTermination()
    assert to_tuples(read_output(feed, "prediction double")) == [(700.0,)] * 3


def test_source_and_schema_are_validated_before_stream_starts(spark, feed):
    with pytest.raises(InvalidInput, match="cannot read"):
        read_line_stream(spark, "text", feed.path("absent"))
    schema_without_area = RecordSchema(
        FLAT_SCHEMA.fields[:2].add(FLAT_SCHEMA.fields["rent"]), ("rooms",), "rent"
    )
    with pytest.raises(InvalidInput, match="area"):
        scoring.start_scoring(
            feed.lines(), MODEL, schema_without_area, feed.sink(), feed.run
        )
    assert not spark.streams.active


def test_batch_replay_is_idempotent(feed):
    feed.send(*make_offer_messages(1, 2, 2))
    with pytest.raises(StreamingQueryException):
        scoring.start_scoring(
            feed.lines(), MODEL, FLAT_SCHEMA, feed.sink(), feed.crashing_run
        ).awaitTermination()
    feed.send(*make_offer_messages(3))
    for _ in range(2):
        scoring.start_scoring(
            feed.lines(), MODEL, FLAT_SCHEMA, feed.sink(), feed.run
        ).awaitTermination()
        assert_same_rows(
            read_output(feed), [(1, 100.0), (2, 200.0), (2, 200.0), (3, 300.0)]
        )


def test_write_error_fails_query_without_data_loss(feed):
    feed.send(*make_offer_messages(1))
    feed.send(*make_offer_messages(2))
    failing_df = feed.lines().filter("assert_true(message_id <> 2) IS NULL")
    with pytest.raises(StreamingQueryException):
        scoring.start_scoring(
            failing_df, MODEL, FLAT_SCHEMA, feed.sink(), feed.run
        ).awaitTermination()
    assert read_output(feed).isEmpty()
    scoring.start_scoring(
        feed.lines(), MODEL, FLAT_SCHEMA, feed.sink(), feed.run
    ).awaitTermination()
    assert_same_rows(read_output(feed), [(1, 100.0), (2, 200.0)])


def test_new_checkpoint_cannot_reuse_existing_output(feed):
    feed.send(*make_offer_messages(1))
    scoring.start_scoring(
        feed.lines(), MODEL, FLAT_SCHEMA, feed.sink(), feed.run
    ).awaitTermination()
    other_run = StreamRun(feed.path("other"), drain=True)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        scoring.start_scoring(
            feed.lines(), MODEL, FLAT_SCHEMA, feed.sink(), other_run
        ).awaitTermination()


def test_run_pins_its_first_model(spark, feed):
    assert scoring.get_or_pin_model(spark, feed.run, lambda: MODEL) == MODEL
    assert (
        scoring.get_or_pin_model(spark, feed.run, lambda: make_rent_model(base=1.0))
        == MODEL
    )


def test_preview_shows_five_rows_and_sink_receives_all_rows(feed, capsys):
    feed.send(*make_offer_messages(*range(1, 9)))
    sink = with_preview(feed.sink(), ["rent", "prediction"])
    scoring.start_scoring(
        feed.lines(), MODEL, FLAT_SCHEMA, sink, feed.run
    ).awaitTermination()
    assert capsys.readouterr().out.count("00.0") == 5
    assert read_output(feed).count() == 8


def test_failed_batch_goes_to_dead_letter_store_and_stream_continues(spark, feed):
    dead_letters = DeadLetterStore(spark, feed.path("failed"))
    sink = feed.sink()

    def flaky_sink(batch_df, batch_id):
        if batch_id == 1:
            raise OSError("made-up outage")
        sink(batch_df, batch_id)

    for messages in (
        make_offer_messages(1),
        make_offer_messages(2, 3, 4, 5),
        make_offer_messages(6),
    ):
        feed.send(*messages)
        scoring.start_scoring(
            feed.lines(), MODEL, FLAT_SCHEMA, flaky_sink, feed.run, dead_letters
        ).awaitTermination()

    assert_same_rows(read_output(feed), [(1, 100.0), (6, 600.0)])
    assert to_tuples(dead_letters.reports()) == [
        ("OSError: made-up outage", 4, ["A,2,0,1", "A,3,0,1", "A,4,0,1"], 1)
    ]
    reprocessed_df = scoring.score_lines(
        dead_letters.lines(feed.lines().schema), MODEL, FLAT_SCHEMA
    )
    assert sorted(row.prediction for row in reprocessed_df.collect()) == [
        200,
        300,
        400,
        500,
    ]


def test_deduplicates_across_batches_crashes_and_restarts(spark, feed):
    def start_query(run):
        return scoring.start_deduplicated_scoring(
            feed.lines(), MODEL, FLAT_SCHEMA, feed.sink(), run
        )

    feed.send(*make_offer_messages(1, 1, 2))
    start_query(feed.run).awaitTermination()
    feed.send(*make_offer_messages(2, 3), make_message(4, "A,3,0,1", sent=10**7))
    with pytest.raises(StreamingQueryException):
        start_query(feed.crashing_run).awaitTermination()
    feed.send(*make_offer_messages(1, 3), make_message(5, "", sent=None))
    start_query(feed.run).awaitTermination()
    assert_same_rows(
        read_output(feed), [(1, 100.0), (2, 200.0), (3, 300.0), (4, 300.0), (5, 700.0)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_each_line_is_scored_or_quarantined_exactly_once_after_crash_between_writes(
    feed,
):
    def failing_sink(batch_df, batch_id):
        raise OSError("made-up outage")

    def start_query(quarantine_sink):
        return scoring.start_scoring_with_quarantine(
            feed.lines(), MODEL, FLAT_SCHEMA, feed.sink(), quarantine_sink, feed.run
        )

    feed.send(
        *make_offer_messages(1), make_message(2, " \t"), make_message(3, "A, B,1,1,1")
    )
    with pytest.raises(StreamingQueryException):
        start_query(failing_sink).awaitTermination()
    start_query(feed.sink("quarantine")).awaitTermination()
    assert to_tuples(read_output(feed)) == [(1, 100.0)]
    quarantined_df = read_output(
        feed, "message_id long, status string, line_text string", "quarantine"
    )
    assert_same_rows(quarantined_df, [(2, "blank", " \t"), (3, "long", "A, B,1,1,1")])


def test_running_stream_rolls_over_to_new_model(spark, feed):
    messages = [
        make_message(minute, "A,0,0,1", received=minute)
        for minute in (-1, 0, 1, 59, 60)
    ]
    models_path = feed.path("models")
    feed.send(*messages[:3])
    save_model(spark, make_rent_model(base=10.0), models_path, deployed_at=BASE_TIME)
    run = dataclasses.replace(feed.run, drain=False, interval="0 seconds")
    query = scoring.start_scoring_with_rollover(
        feed.lines(), models_path, FLAT_SCHEMA, feed.sink(), run
    )
    query.processAllAvailable()
    save_model(
        spark,
        make_rent_model(base=20.0),
        models_path,
        deployed_at=BASE_TIME + timedelta(hours=1),
    )
    feed.send(*messages[3:])
    # Wait twice: the first call can return on a directory listing that started before the file arrived.
    query.processAllAvailable()
    query.processAllAvailable()
    assert_same_rows(
        read_output(
            feed, "batch_id long, message_id long, model_id long, prediction double"
        ),
        [
            (0, -1, None, None),
            (0, 0, 1, 10.0),
            (0, 1, 1, 10.0),
            (1, 59, 1, 10.0),
            (1, 60, 2, 20.0),
        ],
    )


def test_archive_is_partitioned_by_utc_day_and_recovers_from_failed_batch(spark, feed):
    messages = [
        make_message(1, "", sent=None),
        make_message(2, " é ", received=719),
        make_message(3, "x", received=720),
    ]
    feed.send(messages[0])
    start_archiving(feed.lines(), feed.path("archive"), feed.run).awaitTermination()
    feed.send(messages[1])
    feed.send(messages[2])
    failing_df = feed.lines().filter("assert_true(message_id <> 3) IS NULL")
    with pytest.raises(StreamingQueryException):
        start_archiving(failing_df, feed.path("archive"), feed.run).awaitTermination()
    start_archiving(feed.lines(), feed.path("archive"), feed.run).awaitTermination()

    assert_same_rows(
        spark.read.parquet(feed.path("archive")).drop("received_day"), messages
    )
    partitions = sorted(
        folder.name for folder in (feed.folder / "archive").glob("received_day=*")
    )
    assert partitions == ["received_day=2025-03-03", "received_day=2025-03-04"]
