"""Test the stateful streaming queries. All input lines and failures are synthetic."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from pricewright.sources.model_table import load_models
from pricewright.streaming import learning, monitoring
from pricewright.streaming.latest import (
    open_latest_offers_table,
    start_upserting_offers,
)
from pricewright.streaming.progressive import ProgressiveScoringJob
from pricewright.streaming.runner import StreamRun
from pricewright.support.frames import create_small_dataframe
from tests.fixtures import (
    FLAT_SCHEMA,
    BASE_TIME,
    deliver_with_crash_and_replay,
    build_design_matrix,
    make_message,
    generate_flat_rows,
    make_rent_model,
    solve_least_squares,
)
from tests.helpers import assert_same_rows

MODEL = make_rent_model()


def to_messages(rows, minutes_apart=0):
    lines = (
        "A," + ",".join("nan" if value is None else str(value) for value in row)
        for row in rows
    )
    return [
        make_message(index, line, sent=index * minutes_apart)
        for index, line in enumerate(lines)
    ]


@pytest.mark.parametrize(
    "report",
    [
        lambda lines_df: monitoring.compute_running_metrics(
            lines_df, MODEL, FLAT_SCHEMA
        ),
        lambda lines_df: monitoring.compute_feature_shift(
            lines_df, MODEL.preparation, FLAT_SCHEMA
        ),
    ],
    ids=["running metrics", "feature shift"],
)
def test_streaming_report_matches_full_recompute_after_each_batch(spark, feed, report):
    messages = to_messages(generate_flat_rows(30), minutes_apart=500)
    batches = [
        [make_message(99, "junk")],
        messages[10:],
        [*messages[:12], make_message(98, "A,1,inf,1", sent=None)],
    ]
    output = feed.path("output")
    deliver_with_crash_and_replay(
        feed,
        lambda run: monitoring.start_report(report(feed.lines()), output, run),
        *batches,
    )
    for batch_id in range(3):
        expected_df = report(
            create_small_dataframe(
                spark, sum(batches[: batch_id + 1], []), feed.lines().schema
            )
        )
        assert_same_rows(feed.batches().read(batch_id, expected_df.schema), expected_df)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_hourly_errors_count_on_time_messages_once_in_any_order(feed):
    def make_with_error(error, message_id, sent, received):
        return make_message(message_id, f"A,1,0,{100 - error}", sent, received)

    def start_query(run):
        return monitoring.start_hourly_error(
            feed.lines(), MODEL, FLAT_SCHEMA, feed.path("output"), run
        )

    early = make_with_error(3, 1, 0, 1)
    future_dated = make_with_error(7, 2, 6000, 2)
    at_cutoff = make_with_error(-4, 3, 59, 119)
    too_late = make_with_error(99, 4, 59, 120)
    no_event_time = make_with_error(99, 5, None, 120)
    batches = (
        [early, early, future_dated],
        [early, at_cutoff, too_late, no_event_time],
        [make_with_error(1, 6, 600, 600)],
    )
    deliver_with_crash_and_replay(
        feed,
        start_query,
        *batches,
        [early, at_cutoff, make_with_error(5, 7, -600, -599)],
    )

    schema = (
        "window_start timestamp, n_lines long, bias double, mae double, rmse double"
    )
    assert feed.batches().read(0, schema).count() == 2
    assert_same_rows(
        feed.batches().read_last(schema),
        [
            (BASE_TIME - timedelta(hours=10), 1, 5.0, 5.0, 5.0),
            (BASE_TIME, 2, -0.5, 3.5, math.sqrt(12.5)),
            (BASE_TIME + timedelta(hours=10), 1, 1.0, 1.0, 1.0),
            (BASE_TIME + timedelta(hours=100), 1, 7.0, 7.0, 7.0),
        ],
    )


def test_each_published_model_matches_batch_fit_on_cumulative_valid_lines(spark, feed):
    rows = [(1, None, 500.0), *generate_flat_rows(90, gaps=0.3)]
    learner = learning.IncrementalLearner(spark, feed.path("learned"), FLAT_SCHEMA)
    invalid_messages = [
        make_message(0, "A,1,1,nan"),
        make_message(0, "A,1,inf,1"),
        make_message(0, "A,1,1,1,1"),
    ]
    batches = (
        to_messages(rows[:1]),
        to_messages(rows[1:40]),
        invalid_messages,
        to_messages(rows[40:]),
    )
    deliver_with_crash_and_replay(
        feed, lambda run: learning.start_learning(feed.lines(), learner, run), *batches
    )

    published = load_models(spark, learner.models_path)
    assert [stored.model_id for stored in published] == [1, 3]
    assert learner.moments().count == len(rows)
    for stored, train_rows in zip(published, (rows[:40], rows)):
        assert [*stored.model.unit_coefs, stored.model.unit_intercept] == pytest.approx(
            solve_least_squares(*build_design_matrix(train_rows))
        )


@pytest.mark.parametrize(
    ("cuts", "priced_at_once"),
    [([(0, 10), (10, 45), (45, 60)], 40), ([(45, 60), (10, 45), (0, 10)], 25)],
    ids=["in order", "backwards"],
)
def test_period_is_scored_before_training_regardless_of_batch_boundaries(
    feed, cuts, priced_at_once
):
    rows = generate_flat_rows(60)
    job = ProgressiveScoringJob(
        feed.lines(), FLAT_SCHEMA, feed.path("learned"), period=timedelta(hours=1)
    )
    first, second, third = (
        to_messages(rows, minutes_apart=3)[start:end] for start, end in cuts
    )
    deliver_with_crash_and_replay(
        feed, job.start, first, [*second, make_message(99, "", sent=-700_000)], third
    )

    expected = [(BASE_TIME, 0, 20, None, None, None)]
    for hour, n_train in enumerate((20, 40), 1):
        matrix, rents = build_design_matrix(
            rows[n_train : n_train + 20], like=rows[:n_train]
        )
        errors = (
            matrix @ solve_least_squares(*build_design_matrix(rows[:n_train])) - rents
        )
        metrics = errors.mean(), np.abs(errors).mean(), math.sqrt(np.mean(errors**2))
        expected.append((BASE_TIME + timedelta(hours=hour), n_train, 20, *metrics))
    assert_same_rows(job.errors(), expected)
    count_exprs = "count(*)", "count(prediction)"
    assert job.settled().selectExpr(*count_exprs).first() == (61, 40)
    assert job.predictions.read_all("prediction double").selectExpr(
        *count_exprs
    ).first() == (61, priced_at_once)


def test_late_arriving_older_offer_does_not_overwrite_newer_offer(spark, feed):
    table = open_latest_offers_table(spark, feed.path("offers"), FLAT_SCHEMA)
    deliver_with_crash_and_replay(
        feed,
        lambda run: start_upserting_offers(
            feed.lines(), MODEL, FLAT_SCHEMA, table, run
        ),
        [
            make_message(1, "A,1,0,10", sent=5),
            make_message(2, "B,1,0,20", sent=5),
            make_message(3, "C,1,0,30", sent=None),
        ],
        [
            make_message(4, "A,1.0,-0.0,11", sent=5),
            make_message(5, "B,1,0,21", sent=4),
            make_message(6, "a,1,0,40"),
        ],
        [
            make_message(7, "B,1,0,22", sent=None),
            make_message(0, "C,1,0,31", sent=-9),
            make_message(8, "A,1,0,nan", sent=9),
        ],
    )
    assert_same_rows(
        table.read().select("town", "rent"),
        [("A", 11.0), ("B", 20.0), ("C", 31.0), ("a", 40.0)],
    )


def test_new_checkpoint_cannot_upsert_into_existing_table(spark, feed):
    table = open_latest_offers_table(spark, feed.path("offers"), FLAT_SCHEMA)
    start_upserting_offers(
        feed.lines(), MODEL, FLAT_SCHEMA, table, feed.run
    ).awaitTermination()
    other_run = StreamRun(feed.path("other"), drain=True)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_upserting_offers(
            feed.lines(), MODEL, FLAT_SCHEMA, table, other_run
        ).awaitTermination()
