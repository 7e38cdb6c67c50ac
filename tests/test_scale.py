"""Test cluster performance and safety: query plans, size-checked broadcasts and shared work folders."""

import re
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from pricewright import InvalidInput
from pricewright.plans import fitting, ingestion, preparation, scoring
from pricewright.support.folders import (
    SHARED_FOLDER_SETTING,
    OwnFolder,
    Scratch,
    materialize,
    new_work_folder,
)
from pricewright.support.frames import (
    collect_bounded,
    for_many_passes,
    create_small_dataframe,
)
from pricewright.support.joins import broadcast_if_small, join_lookup
from tests.helpers import assert_same_rows, get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        ingestion.cast_columns,
        ingestion.cast_strict_rejects,
        ingestion.parse_feed_lines,
        ingestion.line_roundtrip_mismatches,
        preparation.split_by_key,
        preparation.split_at_random,
        preparation.impute_mean,
        fitting.predict_test_rows,
        scoring.batch_score,
        scoring.explain_predictions,
        scoring.preview_predictions,
    ],
    ids=lambda query: query.__name__,
)
def test_row_level_queries_use_no_shuffle_join_or_udf(spark, sample_tables, query):
    assert not re.search(
        "Exchange|Join|Python|UDF", get_query_plan(query(spark, sample_tables))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    plan = get_query_plan(scoring.row_errors(spark, sample_tables))
    assert "LessThan(price,Infinity)" in plan
    assert "brand" not in plan


def test_lines_are_parsed_once_regardless_of_downstream_filters(spark, sample_tables):
    assert (
        get_query_plan(scoring.brand_error_trend(spark, sample_tables)).count(
            "split(line_text"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [ingestion.line_roundtrip_mismatches, scoring.served_model_error],
    ids=lambda query: query.__name__,
)
def test_parsing_codegen_stays_below_jit_method_size_limit(spark, sample_tables, query):
    result_df = query(spark, sample_tables)
    result_df.collect()
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(result_df, "codegen")
                ),
            )
        )
        < 8000
    )


def test_top_n_per_brand_applies_partial_limit_before_shuffle(spark, sample_tables):
    assert "row_number(), 5, Partial" in get_query_plan(
        scoring.largest_errors_by_brand(spark, sample_tables)
    )


def test_table_is_broadcast_only_within_size_budget(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in get_query_plan(
        df.join(broadcast_if_small(lookup_df), "id", "left_anti")
    )
    assert "Broadcast" not in get_query_plan(
        df.join(broadcast_if_small(lookup_df, budget=1000), "id", "left_anti")
    )


@pytest.mark.parametrize("budget", [1, 300, 10**6])
def test_join_lookup_matches_left_join_for_any_broadcast_budget(spark, budget):
    keys = (
        ["hot"] * 100
        + [None] * 50
        + ["unknown", "x" * 5000]
        + [f"rare {i}" for i in range(40)]
    )
    df = create_small_dataframe(spark, enumerate(keys), "id int, key string")
    lookup_df = materialize(
        df.filter("key <> 'unknown'").groupBy("key").agg(F.count("*").alias("n")),
        "lookup",
    )
    joined_df = join_lookup(df, lookup_df, "key", weight="n", budget=budget)
    assert ("SortMergeJoin" in get_query_plan(joined_df)) == (budget < 10**6)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(InvalidInput, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_work_folders_are_unique_and_under_shared_folder(spark):
    assert new_work_folder(spark, "test").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )
    assert new_work_folder(spark, "test") != new_work_folder(spark, "test")


def test_shared_folder_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert new_work_folder(spark, "test").startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidInput, match=SHARED_FOLDER_SETTING):
        new_work_folder(spark, "test")


@pytest.mark.parametrize(
    "query",
    [fitting.fit_huber, scoring.calibration_by_decile],
    ids=lambda query: query.__name__,
)
def test_multi_pass_job_leaves_nothing_cached(spark, awkward_tables, query):
    spark.catalog.clearCache()
    query(spark, awkward_tables).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_for_many_passes_caches_all_rows_with_bounded_partition_size(spark):
    cores = spark.sparkContext.defaultParallelism
    count = 1_200_000
    skewed_df = spark.range(0, 100, numPartitions=cores).union(
        spark.range(100, count, numPartitions=1)
    )
    spark.catalog.clearCache()
    with for_many_passes(skewed_df) as cached_df:
        assert (
            max(
                size
                for _, size in cached_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            <= 500_000
        )
        assert cached_df.selectExpr("count(*)", "count(DISTINCT id)").first() == (
            count,
            count,
        )
        assert cached_df.storageLevel.useMemory and not skewed_df.storageLevel.useMemory
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("fails", [False, True])
def test_scratch_space_deletes_only_its_own_tables_on_exit(spark, shared_folder, fails):
    (shared_folder / "theirs.parquet").touch()
    with pytest.raises(ZeroDivisionError) if fails else nullcontext(), Scratch(
        spark, "test"
    ) as scratch:
        assert scratch.table(spark.range(3)).count() / (not fails) == 3
    assert [path.name for path in shared_folder.rglob("*.parquet")] == [
        "theirs.parquet"
    ]


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(OSError, match="exists already"):
        OwnFolder(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query", [fitting.train_and_evaluate_csv, fitting.challenge_newest_model]
)
def test_training_cleans_up_materialized_history(
    spark, awkward_tables, shared_folder, query
):
    result_df = query(spark, awkward_tables)
    assert not list(shared_folder.rglob("typed-records-*")) and result_df.collect()
