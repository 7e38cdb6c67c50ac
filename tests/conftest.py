"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricewright.session import build_session, session_settings
from pricewright.support.joins import broadcast_if_small, join_lookup
from tests.awkward_tables import write_edge_case_tables
from tests.fixtures import FeedHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session whose hour and day boundaries differ from UTC, to catch reliance on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.fixture
def shared_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Path]:
    """Point ``spark.checkpoint.dir`` at an isolated directory for a single test."""
    folder = tmp_path_factory.mktemp("own-shared")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(folder)}):
            yield folder


@pytest.fixture
def one_file_per_batch(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr("pricewright.sources.streams.BATCH_BYTES_PER_CORE", 1)


@pytest.fixture
def tiny_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Lower the broadcast limits so that joins take their large-data code paths."""
    for join_fn in (broadcast_if_small, join_lookup):
        monkeypatch.setattr(join_fn, "__defaults__", (400,))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> Iterator[FeedHarness]:
    yield FeedHarness(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
