"""Tests for outage detection and matching predictions to late-arriving prices. All messages are synthetic."""

from datetime import timedelta

from pricewright.operators.arrivals import find_outages
from pricewright.streaming.matching import PriceMatchingJob
from pricewright.support.frames import create_small_dataframe
from tests.fixtures import (
    FLAT_SCHEMA,
    BASE_TIME,
    deliver_with_crash_and_replay,
    make_message,
    make_rent_model,
)
from tests.helpers import assert_same_rows


def test_outage_threshold_and_sent_time_bounds_are_exclusive(spark, feed):
    minute_offsets = [
        (0, 0),
        (1, 15),
        (15, 30.5),
        (16, 30.5),
        (17, 3000),
        (30.5, 3000),
        (None, 3000),
        (20, 0),
    ]
    messages = [
        make_message(message_id, "", *pair)
        for message_id, pair in enumerate(minute_offsets)
    ]
    messages_df = create_small_dataframe(spark, messages * 2, feed.lines().schema)
    boundaries = [
        BASE_TIME + timedelta(minutes=minutes) for minutes in (15, 30.5, 3000)
    ]
    outages_df = find_outages(
        messages_df, "message_id", "sent_at", "received_at", timedelta(minutes=15)
    )
    assert_same_rows(
        outages_df, [(*boundaries[:2], 2, 2983 * 60.0), (*boundaries[1:], 0, None)]
    )


def test_predictions_are_emitted_immediately_and_matched_when_prices_arrive(feed):
    week_minutes = 7 * 24 * 60
    job = PriceMatchingJob(
        feed.lines(), make_rent_model(), FLAT_SCHEMA, feed.path("matching")
    )
    unpriced = [
        make_message(message_id, f"{town},1,0,nan")
        for message_id, town in enumerate("ABC")
    ]
    prices = [
        make_message(3, "A,1,0,1"),
        make_message(5, "A,1.0,-0,130", 90),
        make_message(6, "B,1,0,90", week_minutes),
    ]
    late_prices = [
        make_message(4, "A,1,0,120", 90),
        make_message(7, "C,1,0,1", week_minutes + 0.01),
        make_message(8, "C,1,0,inf", 1),
    ]
    deliver_with_crash_and_replay(
        feed,
        lambda run: job.start(feed.sink(), run),
        unpriced,
        [*prices, *unpriced],
        [],
        late_prices,
    )
    assert_same_rows(
        job.read(),
        [
            (0, 100.0, 4, 120.0, 20.0),
            (1, 100.0, 6, 90.0, -10.0),
            (2, 100.0, None, None, None),
        ],
    )
    assert_same_rows(
        feed.batches().read_all("message_id long, batch_id long"),
        [(0, 0), (1, 0), (2, 0)],
    )
