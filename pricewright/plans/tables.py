"""The five Parquet input tables of the built-in queries, and shared views derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.models.linear import LinearModel
from pricewright.models.scoring import StoredModel, predict
from pricewright.operators.cleaning import filter_usable_rows
from pricewright.operators.csv_lines import csv_records
from pricewright.operators.lines import LINE
from pricewright.operators.splitting import Split, content_key, keyed_split
from pricewright.schema import LAPTOP
from pricewright.sources.model_table import load_models, newest_model
from pricewright.sources.streams import MESSAGE_ID, read_line_stream
from pricewright.sources.tables import read_parquet

LAPTOP_ID = "laptop_id"
RECORD_ID = "record_id"
BRAND = "brand"
PRICE = LAPTOP.label


@dataclass(frozen=True)
class Tables:
    """Readers for a folder that stores each table as a Parquet file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def history_csv(self) -> DataFrame:
        """Read the raw training CSV lines as rows of (file_id, line_no, line_text)."""
        return read_parquet(self.spark, self.path("history_csv"))

    def history_records(self) -> DataFrame:
        """Read the training records, each with a ``record_id`` and uncast string fields."""
        return read_parquet(self.spark, self.path("history_records"))

    def laptops(self) -> DataFrame:
        """Read the typed offers, each with a ``laptop_id``."""
        return read_parquet(self.spark, self.path("laptops"))

    def feed_lines(self) -> DataFrame:
        """Read the recorded feed as rows of (message_id, sent_at, received_at, line_text)."""
        return read_parquet(self.spark, self.path("feed_lines"))

    def feed_stream(self, *timestamp_cols: str, **options: str) -> DataFrame:
        """Stream the feed's ids, lines and the given timestamp columns in place, with no ordering guarantee."""
        return read_line_stream(
            self.spark, "parquet", self.path("feed_lines"), **options
        ).select(MESSAGE_ID, *timestamp_cols, LINE)

    def price_models(self) -> list[StoredModel]:
        """Load all stored models."""
        return load_models(self.spark, self.path("price_models"))

    def newest_model(self) -> LinearModel:
        """Load the stored model with the highest id."""
        return newest_model(self.spark, self.path("price_models")).model

    def csv_records(self) -> DataFrame:
        """Parse the training CSV lines into records with string fields."""
        return csv_records(self.history_csv(), LAPTOP)

    def split_csv_records(self) -> Split:
        """Split the training CSV records 80/20 by content hash, since they have no id."""
        return keyed_split(self.csv_records(), content_key(LAPTOP))

    def split_history_records(self) -> Split:
        """Split the uncast training records 80/20 by id."""
        return keyed_split(self.history_records(), F.col(RECORD_ID))

    def usable_laptops(self) -> DataFrame:
        """Return the offers with a finite price and no infinite feature."""
        return filter_usable_rows(self.laptops(), LAPTOP)

    def split_laptops(self) -> Split:
        """Split the usable offers 80/20 by id."""
        return keyed_split(self.usable_laptops(), F.col(LAPTOP_ID))

    def scored_laptops(self) -> DataFrame:
        """Score the usable offers with the latest stored model."""
        return predict(self.usable_laptops(), self.newest_model())
