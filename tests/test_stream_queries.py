"""Test the behaviour of the built-in streaming queries beyond their final output. All failures are simulated."""

import subprocess
import sys
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricewright.cli import main
from pricewright.plans import streams
from pricewright.plans.streams_sql import (
    FEED_METRICS,
    FEED_PREDICTIONS,
    HOURLY_ERROR,
    PREDICTIONS_WITH_DUPLICATES,
)
from pricewright.plans.workspace import Workspace
from pricewright.sources.tables import NumberedFolders
from tests.helpers import assert_matches_sql, assert_same_rows, to_tuples, run_sql


def copy_tables_with_modified_feed(
    tables, folder, transform=lambda feed: feed, files=4
):
    """Symlink the static tables into `folder` and write the feed there, transformed, shuffled and split into files."""
    for name in ("history_csv", "history_records", "laptops", "price_models"):
        (folder / f"{name}.parquet").symlink_to(f"{tables}/{name}.parquet")
    feed = transform(pq.read_table(f"{tables}/feed_lines.parquet"))
    (folder / "feed_lines.parquet").mkdir()
    for file_index, row_indices in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(feed)), files)
    ):
        pq.write_table(
            feed.take(row_indices),
            folder / "feed_lines.parquet" / f"{file_index}.parquet",
        )
    return str(folder)


def read_feed_lines(tables):
    return run_sql(tables, "SELECT line_text FROM feed_lines")["line_text"].to_pylist()


@pytest.mark.parametrize("files", [1, 4])
@pytest.mark.usefixtures("one_file_per_batch")
def test_preview_has_five_correct_predictions_per_batch(
    spark, awkward_tables, tmp_path, files
):
    preview = to_tuples(
        streams.stream_batch_preview(
            spark, copy_tables_with_modified_feed(awkward_tables, tmp_path, files=files)
        )
    )
    assert Counter(row[0] for row in preview) == dict.fromkeys(range(files), 5)
    expected_by_id = {
        row[0]: row for row in to_tuples(run_sql(awkward_tables, FEED_PREDICTIONS))
    }
    assert_same_rows(
        [row[1:] for row in preview], [expected_by_id[row[1]] for row in preview]
    )


def test_score_then_learn_scores_all_but_first_day_regardless_of_feed_layout(
    spark, tables, tmp_path, request
):
    days = streams.stream_score_then_learn(spark, tables).collect()
    cumulative_counts = np.cumsum([day.n_tested for day in days]).tolist()
    assert [day.n_learned for day in days] == [0, *cumulative_counts[:-1]] and len(
        days
    ) > 30
    assert cumulative_counts[-1] == run_sql(tables, FEED_METRICS)["n_used"][0].as_py()
    assert days[0].mae is None and all(0 < day.mae <= day.rmse for day in days[1:])

    blank_message = {
        "message_id": -7,
        "received_at": datetime(2024, 1, 1, tzinfo=UTC),
        "line_text": "",
    }
    modified_tables = copy_tables_with_modified_feed(
        tables,
        tmp_path,
        lambda feed: pa.concat_tables(
            [feed, feed.from_pylist([blank_message], feed.schema)]
        ),
    )
    request.getfixturevalue("one_file_per_batch")
    assert_same_rows(
        streams.stream_score_then_learn(spark, modified_tables).collect(), days
    )


def test_score_then_learn_runs_as_first_job_of_application(
    spark, awkward_tables, tmp_path
):
    """Run in a new application: only its first columns have IDs low enough to collide with lambda variables."""
    script = (
        "import sys\n"
        "from pricewright.plans.streams import stream_score_then_learn\n"
        "from pricewright.session import build_session\n"
        "stream_score_then_learn(build_session('local[2]'), sys.argv[1]).write.parquet(sys.argv[2])"
    )
    output = str(tmp_path / "days")
    command = [sys.executable, "-c", script, awkward_tables, output]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 0, process.stderr
    assert_same_rows(
        spark.read.parquet(output),
        streams.stream_score_then_learn(spark, awkward_tables),
    )


def test_hourly_monitor_processes_all_unsorted_input_across_restart(
    spark, sample_tables, tmp_path
):
    tables = copy_tables_with_modified_feed(sample_tables, tmp_path)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    options = f"--models {tables}/price_models.parquet --source parquet --lines {input_dir} --option maxFilesPerTrigger=1"
    for names in (("0.parquet", "1.parquet"), ("2.parquet", "3.parquet")):
        for name in names:
            (input_dir / name).symlink_to(tmp_path / "feed_lines.parquet" / name)
        main(
            f"monitor hourly {options} --output {output_dir} --checkpoint {tmp_path}/progress --drain".split()
        )
    schema = (
        "window_start timestamp, n_lines long, bias double, mae double, rmse double"
    )
    assert_matches_sql(
        NumberedFolders(spark, str(output_dir)).read(3, schema),
        sample_tables,
        HOURLY_ERROR,
    )


def test_all_lines_are_scored_when_no_batch_fails(spark, tables):
    batches = streams.stream_skip_failed_batches(spark, tables).collect()
    assert {batch.status for batch in batches} == {"scored"}
    assert sum(batch.n_lines for batch in batches) == len(read_feed_lines(tables))


def test_sink_failure_skips_only_affected_batch(
    spark, awkward_tables, one_file_per_batch, monkeypatch
):
    original_sink = Workspace.sink

    def flaky_sink(workspace, output):
        def write(batch_df, batch_id):
            if batch_id == 1:
                raise OSError("made-up outage")
            original_sink(workspace, output)(batch_df, batch_id)

        return write

    monkeypatch.setattr(Workspace, "sink", flaky_sink)
    before, failed, after = sorted(
        streams.stream_skip_failed_batches(spark, awkward_tables).collect()
    )
    lines = read_feed_lines(awkward_tables)
    assert [before.status, failed.status, after.status] == [
        "scored",
        "failed",
        "scored",
    ]
    assert before.n_lines + failed.n_lines + after.n_lines == len(lines)
    assert failed.error == "OSError: made-up outage"
    assert [line in lines for line in failed.sample_lines.split("\n")] == [True] * 3


def test_restart_processes_remaining_input_and_is_idempotent(
    spark, sample_tables, tmp_path, monkeypatch
):
    def set_constant_arrival_time(feed):
        arrival_times = pa.repeat(feed["received_at"][0], len(feed))
        return feed.drop_columns("received_at").append_column(
            "received_at", arrival_times
        )

    tables = copy_tables_with_modified_feed(
        sample_tables, tmp_path, set_constant_arrival_time, files=1
    )
    runs = []
    start_scoring = streams.scoring.start_scoring
    workspace = Workspace(spark, "test")

    def run_and_record_count(*args):
        query = start_scoring(*args)
        query.awaitTermination()
        runs.append(
            (args, workspace.all_batches("predictions", streams.SCORED_SCHEMA).count())
        )
        return query

    monkeypatch.setattr(streams, "Workspace", lambda *_: workspace)
    monkeypatch.setattr(streams.scoring, "start_scoring", run_and_record_count)
    assert_matches_sql(
        streams.score_stream_restart(spark, tables), tables, PREDICTIONS_WITH_DUPLICATES
    )
    run_and_record_count(*runs[-1][0])
    first_count, second_count, third_count = (row_count for _, row_count in runs)
    assert 0 < first_count < second_count == third_count == len(read_feed_lines(tables))
