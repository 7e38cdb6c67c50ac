"""Tests for the table holding the latest row per key: correctness, and the cost of merges and reads."""

import re

import numpy as np
import pytest
from pyspark.sql.types import StructType

from pricewright import InvalidInput
from pricewright.sources.latest_table import LatestTable
from pricewright.support.frames import create_small_dataframe
from tests.helpers import assert_same_rows, get_query_plan

COLUMNS = StructType().add("key", "integer").add("version", "integer")


def make_latest_table(spark, table_dir, buckets=4, **options):
    return LatestTable(
        spark,
        str(table_dir),
        COLUMNS,
        ["key"],
        ["version"],
        buckets,
        rows_per_folder=1,
        **options
    )


def make_versions_df(spark, keys, version):
    return create_small_dataframe(spark, [(key, version) for key in keys], COLUMNS)


def get_file_mtimes(table_dir):
    return {
        path: path.stat().st_mtime_ns for path in table_dir.glob("rows/**/*.parquet")
    }


@pytest.mark.parametrize("compact_at", [0, 1, 1000])
def test_table_contents_are_independent_of_compaction_frequency(
    spark, tmp_path, compact_at
):
    rng = np.random.default_rng(5)
    latest_versions = {}
    table = make_latest_table(spark, tmp_path, compact_at=compact_at, keep_batches=0)
    assert table.read().isEmpty()
    for batch_id, n_rows in enumerate((10, 0, 10, 10)):
        rows = rng.integers([0, 0], [12, 100], (n_rows, 2)).tolist()
        for _ in range(2):
            table.merge(create_small_dataframe(spark, rows, COLUMNS), batch_id)
        for key, version in rows:
            latest_versions[key] = max(version, latest_versions.get(key, version))
        assert_same_rows(table.read(), latest_versions.items())


def test_small_batch_adds_one_file_and_read_shuffles_only_updated_keys(spark, tmp_path):
    table = make_latest_table(spark, tmp_path)
    table.merge(make_versions_df(spark, [None, *range(1000)], 1), 0)
    mtimes_before = get_file_mtimes(tmp_path)
    assert "Exchange" not in get_query_plan(table.read())

    for _ in range(2):
        table.merge(make_versions_df(spark, [None], 2), 1)
    assert (
        mtimes_before.items() < get_file_mtimes(tmp_path).items()
        and len(get_file_mtimes(tmp_path)) == len(mtimes_before) + 1
    )
    assert_same_rows(table.read(), [(None, 2), *((key, 1) for key in range(1000))])
    unshuffled_plan, shuffled_plan = re.split(
        r"Exchange hashpartitioning\(key#", get_query_plan(table.read(), "simple")
    )
    assert (
        "LeftAnti, BuildRight" in unshuffled_plan
        and "LeftSemi, BuildRight" in shuffled_plan
    )


def test_cleanup_deletes_only_files_written_by_current_run(spark, tmp_path):
    make_latest_table(spark, tmp_path).merge(make_versions_df(spark, range(20), 0), 0)
    previous_run_mtimes = get_file_mtimes(tmp_path)
    table = make_latest_table(spark, tmp_path, keep_batches=1)
    for batch_id in range(1, 4):
        snapshot_df = table.read()
        table.merge(make_versions_df(spark, range(20), batch_id), batch_id)
        assert_same_rows(snapshot_df, make_versions_df(spark, range(20), batch_id - 1))
    assert previous_run_mtimes.items() < get_file_mtimes(tmp_path).items()
    assert len(list((tmp_path / "rows").iterdir())) == 3
    with pytest.raises(InvalidInput, match="4 buckets"):
        make_latest_table(spark, tmp_path, buckets=5).read()
