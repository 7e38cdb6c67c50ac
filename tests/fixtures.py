"""A second record schema to verify that the library is schema-agnostic, and a harness for streaming tests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright import RecordSchema
from pricewright.models.linear import LinearModel
from pricewright.operators.features import FeatureScale, Preparation
from pricewright.sources.streams import read_line_stream
from pricewright.sources.tables import NumberedFolders
from pricewright.streaming.runner import Sink, StreamRun, folder_sink
from pricewright.support.frames import create_small_dataframe
from tests.awkward_tables import FEED_COLUMNS

# Rental flats. All towns and rents in the tests are synthetic.
FLAT_SCHEMA = RecordSchema(
    StructType()
    .add("town", "string")
    .add("rooms", "integer")
    .add("area", "double")
    .add("rent", "double"),
    features=("rooms", "area"),
    label="rent",
)
BASE_TIME = datetime(2025, 3, 3, 12, tzinfo=UTC)


def make_rent_model(
    per_room: float = 100.0, per_area: float = 10.0, base: float = 0.0
) -> LinearModel:
    """Build the model ``base + per_room * rooms + per_area * area``, imputing missing rooms as 2 and area as 50."""
    scales = FeatureScale("rooms", 2, 0.0, 1.0), FeatureScale("area", 50.0, 0.0, 1.0)
    return LinearModel(Preparation(scales), (per_room, per_area), base)


def make_flats_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (rooms, area, rent) or (town, rooms, area, rent) rows, with a sequential ``id``."""
    padded_rows = [
        (row_id, *[None] * (4 - len(row)), *row) for row_id, row in enumerate(rows)
    ]
    return create_small_dataframe(
        spark, padded_rows, "id long, town string, rooms int, area double, rent double"
    )


def generate_flat_rows(
    count: int, seed: int = 1, gaps: float = 0.1, noise: float = 40.0
) -> list[tuple]:
    """Generate noisy linear (rooms, area, rent) rows. Each feature is null or NaN with probability ``gaps``."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(count):
        rooms = int(rng.integers(1, 7))
        area = 20 * rooms + rng.normal(0, 15)
        rent = 300 + 80 * rooms + 6 * area + rng.normal(0, noise)
        missing_value = None if rng.random() < 0.5 else float("nan")
        rows.append(
            (
                None if rng.random() < gaps else rooms,
                missing_value if rng.random() < gaps else area,
                rent,
            )
        )
    return rows


def build_design_matrix(
    rows: list[tuple], like: list[tuple] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (rooms, area, 1) matrix and the rents, mean-imputing features from ``like`` (default: ``rows``)."""
    values, reference = (
        np.array([row[-3:] for row in dataset], dtype=float)
        for dataset in (rows, like or rows)
    )
    fill_values = np.trunc(np.nanmean(reference[:, 0])), np.nanmean(reference[:, 1])
    return (
        np.c_[
            np.where(np.isnan(values[:, :2]), fill_values, values[:, :2]),
            np.ones(len(rows)),
        ],
        values[:, 2],
    )


def solve_least_squares(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(matrix, labels, rcond=None)[0]


def make_message(
    message_id: int, line: str, sent: float | None = 0, received: float | None = None
) -> tuple:
    """Build a feed row. Times are in minutes after ``BASE_TIME``; ``received`` defaults to ``sent``."""
    sent_at = None if sent is None else BASE_TIME + timedelta(minutes=sent)
    return (
        message_id,
        sent_at,
        BASE_TIME + timedelta(minutes=(sent or 0) if received is None else received),
        line,
    )


class FeedHarness:
    """A file source, a checkpoint and named sinks. Each run resumes from the checkpoint and stops once caught up."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.run = StreamRun(self.path("checkpoint"), drain=True)
        self.crashing_run = CrashingRun(self.path("checkpoint"), drain=True)
        self._files = 0
        (folder / "inbox").mkdir()
        self.send()

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def send(self, *messages: tuple) -> None:
        """Atomically add a file of messages to the source directory."""
        self._files += 1
        table = pa.Table.from_pylist(
            [dict(zip(FEED_COLUMNS, row)) for row in messages], pa.schema(FEED_COLUMNS)
        )
        pq.write_table(table, self.folder / "next.parquet")
        (self.folder / "next.parquet").rename(
            self.folder / "inbox" / f"{self._files}.parquet"
        )

    def lines(self) -> DataFrame:
        return read_line_stream(self.spark, "parquet", self.path("inbox"))

    def sink(self, name: str = "output") -> Sink:
        return folder_sink(self.spark, self.path(name))

    def batches(self, name: str = "output") -> NumberedFolders:
        return NumberedFolders(self.spark, self.path(name))


class CrashingRun(StreamRun):
    """A run that fails after the sink has processed a batch but before Spark commits it."""

    def feed(self, df, sink, mode="append"):
        def write_then_crash(batch_df: DataFrame, batch_id: int) -> None:
            sink(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return super().feed(df, write_then_crash, mode)


def deliver_with_crash_and_replay(
    feed: FeedHarness,
    start_query: Callable,
    first_batch: list,
    second_batch: list,
    *later_batches: list,
) -> None:
    """Send each list of messages as one batch in its own run. The second batch crashes and is replayed on restart."""
    feed.send(*first_batch)
    start_query(feed.run).awaitTermination()
    feed.send(*second_batch)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_query(feed.crashing_run).awaitTermination()
    for messages in later_batches:
        feed.send(*messages)
        start_query(feed.run).awaitTermination()
