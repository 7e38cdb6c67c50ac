"""Tests for model tables that grow continuously, such as those written by streaming training."""

import re
from datetime import timedelta

from pyspark.sql import functions as F

from pricewright.evaluation.reports import compare_models
from pricewright.models.scoring import MAX_MODELS, StoredModel
from pricewright.sources.model_table import (
    build_model_row,
    predict_with_deployed_models,
)
from pricewright.streaming.scoring import start_scoring_with_rollover
from pricewright.support.frames import create_small_dataframe
from tests.fixtures import (
    FLAT_SCHEMA,
    BASE_TIME,
    make_flats_df,
    make_message,
    make_rent_model,
)
from tests.helpers import assert_same_rows, get_query_plan


def write_models(spark, path, n_models, per_minute=1):
    """Write models that predict their own ID, with ``per_minute`` deployed each minute starting at ``BASE_TIME``."""
    model_ids = F.expr(f"explode(sequence(0L, {n_models - 1}))")
    models_df = build_model_row(
        spark, make_rent_model(0.0, 0.0), 0, BASE_TIME
    ).withColumn("model_id", model_ids)
    deployed_at = F.expr(
        f"timestampadd(MINUTE, model_id div {per_minute}, deployed_at)"
    )
    models_df.withColumns(
        {"intercept": F.col("model_id") * 1.0, "deployed_at": deployed_at}
    ).write.parquet(path)


def test_stream_rollover_supports_more_models_than_broadcast_limit(spark, feed):
    write_models(spark, feed.path("models"), MAX_MODELS + 500)
    for minutes in ([MAX_MODELS + 100.5], [-1, 0, MAX_MODELS - 0.5, MAX_MODELS, 10**6]):
        feed.send(*(make_message(0, "A,1,1,1", sent=minute) for minute in minutes))
        start_scoring_with_rollover(
            feed.lines(), feed.path("models"), FLAT_SCHEMA, feed.sink(), feed.run
        ).awaitTermination()
    output_df = (
        feed.batches().read_all("model_id long, prediction double").drop("batch_id")
    )
    expected_ids = [0, *(MAX_MODELS + offset for offset in (100, -1, 0, 499))]
    assert_same_rows(
        output_df,
        [(None, None), *((model_id, float(model_id)) for model_id in expected_ids)],
    )


def test_highest_model_id_breaks_deployment_time_ties_across_chunks(spark, tmp_path):
    write_models(spark, str(tmp_path / "models"), 12, per_minute=3)
    timestamps = [
        None,
        *(BASE_TIME + timedelta(minutes=minute) for minute in (0.5, 1, 2, 9)),
    ]
    df = create_small_dataframe(
        spark,
        [(1, 1.0, ts) for ts in timestamps],
        "rooms int, area double, at timestamp",
    )
    scored_df = predict_with_deployed_models(
        df, str(tmp_path / "models"), "at", models_at_once=4
    )
    assert_same_rows(scored_df.select("model_id"), [(None,), (2,), (5,), (8,), (11,)])


def test_compare_models_aggregate_count_does_not_grow_with_model_count(
    spark, monkeypatch
):
    flats_df = make_flats_df(spark, [(1, 0.0, 105.0), (None, 0.0, 210.0)])
    plans = []
    original_collect = type(flats_df).collect
    monkeypatch.setattr(
        type(flats_df),
        "collect",
        lambda df: plans.append(get_query_plan(df)) or original_collect(df),
    )
    for n_models in (8, 100):
        models = [
            StoredModel(model_id, BASE_TIME, make_rent_model(100.0 + model_id))
            for model_id in range(n_models)
        ]
        comparison_df = compare_models(flats_df, models, "rent").select(
            "model_id", "mae", "is_best"
        )
        assert_same_rows(
            comparison_df,
            [
                (model_id, 1.5 * abs(model_id - 5), model_id == 5)
                for model_id in range(n_models)
            ],
        )
    n_aggs_few_models, n_aggs_many_models = (
        len(re.findall("partial_", plan)) for plan in plans
    )
    assert n_aggs_few_models == n_aggs_many_models > 0
