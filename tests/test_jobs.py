"""Tests for the end-to-end jobs and the CLI. All records are synthetic and all failures are simulated."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright import InvalidInput, NotEnoughData, jobs
from pricewright.cli import main
from pricewright.models.least_squares import fit_linear
from pricewright.models.training import train_and_evaluate
from pricewright.operators.splitting import Split
from pricewright.sources.model_table import (
    load_models,
    build_model_row,
    newest_model,
    save_model,
)
from pricewright.sources.tables import read_table
from pricewright.streaming.latest import open_latest_offers_table
from tests.fixtures import (
    FLAT_SCHEMA,
    BASE_TIME,
    build_design_matrix,
    make_flats_df,
    make_message,
    generate_flat_rows,
    make_rent_model,
    solve_least_squares,
)
from tests.helpers import assert_same_rows

FIELDS = "town string, rooms int, area double, rent double"
RECORD_ARGS = ["--fields", FIELDS, "--features", "rooms", "area", "--label", "rent"]


def history(spark, rows, train_condition="id % 5 > 0"):
    raw_df = make_flats_df(spark, rows).select(
        "id", *[F.col(name).cast("string") for name in FLAT_SCHEMA.names]
    )
    return Split(raw_df.withColumn("is_train", F.expr(train_condition)))


def test_model_round_trips_through_save_and_load(spark, tmp_path):
    fitted_model = fit_linear(make_flats_df(spark, generate_flat_rows(50)), FLAT_SCHEMA)
    path = str(tmp_path)
    assert [
        save_model(spark, model, path, deployed_at=BASE_TIME)
        for model in (make_rent_model(), fitted_model)
    ] == [1, 2]
    assert [
        (stored.deployed_at, stored.model) for stored in load_models(spark, path)
    ] == [(BASE_TIME, make_rent_model()), (BASE_TIME, fitted_model)]
    assert newest_model(spark, path).model == fitted_model


def test_scoring_requires_complete_model_and_feature_columns(spark, tmp_path):
    df = make_flats_df(spark, [(1, 1.0, 1.0)])
    model_df = build_model_row(spark, make_rent_model(), 1)
    for name, table_df in {
        "empty": model_df.limit(0),
        "partial": model_df.drop("area_std"),
        "whole": model_df,
    }.items():
        table_df.write.parquet(str(tmp_path / name))
    expected_errors = {
        "absent": "cannot read",
        "empty": "no model",
        "partial": "area_std",
        "whole": "rooms",
    }
    for name, error_pattern in expected_errors.items():
        with pytest.raises(InvalidInput, match=error_pattern):
            jobs.score_table(df.drop("rooms"), str(tmp_path / name))


@pytest.mark.parametrize(
    ("rows", "trains"),
    [
        (generate_flat_rows(20), "true"),
        (generate_flat_rows(20), "false"),
        ([(1, 1.0, None)] * 9, "id > 0"),
        ([], "true"),
    ],
    ids=["no test row", "no training row", "no price", "no record"],
)
def test_stream_does_not_start_without_train_and_test_rows(spark, feed, rows, trains):
    with pytest.raises(NotEnoughData):
        jobs.train_then_score(
            history(spark, rows, trains),
            feed.lines(),
            FLAT_SCHEMA,
            feed.sink(),
            feed.run,
        )
    assert not spark.streams.active


def test_evaluation_failure_does_not_block_scoring_and_restart_reuses_model(
    spark, feed, caplog
):
    def failing_report(evaluation):
        raise OSError("made-up outage")

    rows = generate_flat_rows(50)
    for records in (rows, generate_flat_rows(50, seed=2)):
        feed.send(make_message(1, "A,3,70,"))
        job = jobs.train_then_score(
            history(spark, records),
            feed.lines(),
            FLAT_SCHEMA,
            feed.sink(),
            feed.run,
            failing_report,
        )
        job.awaitTermination()
    expected = solve_least_squares(
        *build_design_matrix([row for row_id, row in enumerate(rows) if row_id % 5])
    ) @ [3, 70, 1]
    assert_same_rows(
        feed.batches().read_all("prediction double, batch_id long"),
        [(expected, 0), (expected, 1)],
    )
    assert caplog.text.count("could not be evaluated") == 1


@pytest.fixture
def cli(spark, tmp_path, capsys):
    """Write history.csv to ``tmp_path`` and return a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns the output."""
    lines = (
        f"A,{rooms},{area},{5 * rooms + 2 * area}\n"
        for rooms in range(10)
        for area in range(20)
    )
    (tmp_path / "history.csv").write_text(
        "Town,Rooms,Area,Rent\n" + "".join(lines) + "B,4.0,10,n/a\n"
    )

    def run_command(command, *extra_args, status=0):
        assert (
            main([*command.replace("@", f"{tmp_path}/").split(), *extra_args]) == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def assert_predictions_match_labels(scored_df):
    rents, predictions = np.array(
        scored_df.select(F.coalesce("rent", F.lit(40.0)), "prediction").collect()
    ).T
    assert len(rents) == 201 and predictions == pytest.approx(rents, abs=1e-9)


@pytest.mark.parametrize("split", ["content", "random"])
def test_run_command_trains_evaluates_and_scores(spark, cli, tmp_path, split):
    cli("export --history @history.csv --output @lines", *RECORD_ARGS)
    command = "run --history @history.csv --lines @lines --output @scored --checkpoint @progress --drain --preview"
    report, preview = cli(command, "--split", split, *RECORD_ARGS).split("\n", 1)
    assert (
        json.loads(report).items() >= {"n_read": 201, "n_kept": 200, "r2": 1.0}.items()
    )
    assert preview.startswith("Batch 0")
    assert_predictions_match_labels(spark.read.parquet(str(tmp_path / "scored")))


def test_pipeline_steps_run_as_separate_commands(spark, cli, tmp_path):
    assert (
        json.loads(
            cli(
                "train --history @history.csv --models @models --unless-worse",
                *RECORD_ARGS,
            )
        )["model_id"]
        == 1
    )
    cli("load --history @history.csv --output @typed", *RECORD_ARGS)
    cli("score --models @models --table @typed --output @scored")
    assert_predictions_match_labels(read_table(spark, str(tmp_path / "scored")))

    cli("export --history @history.csv --output @lines", *RECORD_ARGS)
    cli(
        "stream --models @models --lines @lines --output @live --checkpoint @at --failed-batches @bad --drain",
        *RECORD_ARGS,
    )
    assert_predictions_match_labels(spark.read.parquet(str(tmp_path / "live")))


@pytest.mark.parametrize(
    ("command", "result", "n_rows"),
    [
        ("stream --once --preview", "out", 2),
        ("stream --quarantine @bad", "bad", 1),
        ("stream --follow-models", "out", 3),
        ("monitor metrics", "out", 1),
        ("monitor hourly", "out", 1),
        ("monitor shift", "out", 8),
        ("merge", "out", 1),
    ],
)
def test_streaming_commands_write_expected_row_counts(
    spark, cli, feed, command, result, n_rows
):
    save_model(spark, make_rent_model(), feed.path("models"))
    feed.send(
        make_message(1, "A,1,1,1"), make_message(1, "A,1,1,1"), make_message(2, "junk")
    )
    cli(
        f"{command} --models @models --source parquet --lines @inbox --output @out --checkpoint @at --drain",
        *RECORD_ARGS,
    )
    path = feed.path(result)
    output_df = (
        open_latest_offers_table(spark, path, FLAT_SCHEMA).read()
        if command == "merge"
        else spark.read.parquet(path)
    )
    assert output_df.count() == n_rows


def test_learn_command_trains_on_archived_lines(spark, cli, tmp_path):
    cli("export --history @history.csv --output @lines", *RECORD_ARGS)
    cli("archive --lines @lines --output @archive --checkpoint @archiving --drain")
    cli(
        "learn --source parquet --lines @archive --output @learned --checkpoint @learning --drain",
        *RECORD_ARGS,
    )
    assert newest_model(
        spark, str(tmp_path / "learned" / "models")
    ).model.unit_coefs == pytest.approx([5, 2])


def test_model_with_higher_test_error_is_not_saved(spark, tmp_path):
    rows = generate_flat_rows(200, gaps=0)
    better_result, worse_result = (
        train_and_evaluate(history(spark, rows, f"id < {n_train}"), FLAT_SCHEMA)
        for n_train in (150, 2)
    )
    saved_ids = [
        jobs.save_unless_worse(result, FLAT_SCHEMA, str(tmp_path))
        for result in (worse_result, better_result, worse_result)
    ]
    assert saved_ids == [1, 2, None]
    assert newest_model(spark, str(tmp_path)).model == better_result.model


def test_invalid_input_returns_nonzero_exit_status(cli):
    assert "cannot read" in cli(
        "train --history @absent.csv --models @models", status=1
    )
    assert "not a valid" in cli(
        "load --history @history.csv --output @typed --strict", *RECORD_ARGS, status=1
    )


def test_query_command_runs_builtin_query_by_name(cli, sample_tables):
    assert "storage_capacity" in cli("query fit_price_model --tables", sample_tables)
