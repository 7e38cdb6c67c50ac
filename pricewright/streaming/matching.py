"""Score unlabeled lines and compare each prediction with the next observed price for the same configuration."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricewright.functions.numbers import is_infinite, is_missing
from pricewright.functions.periods import MICROSECOND, utc_day
from pricewright.models.linear import LinearModel
from pricewright.models.scoring import PREDICTION, predict
from pricewright.operators.arrivals import with_following_min
from pricewright.operators.cleaning import filter_finite_rows
from pricewright.operators.lines import parse_complete_lines
from pricewright.schema import RecordSchema, require_columns
from pricewright.sources.latest_table import LatestTable
from pricewright.sources.streams import MESSAGE_ID, RECEIVED_AT
from pricewright.sources.tables import NumberedFolders
from pricewright.streaming.copies import start_deduplicated_stream
from pricewright.streaming.runner import Sink, StreamRun, folder_sink
from pricewright.support.joins import broadcast_if_small

_MATCH_SCHEMA = "message_id long, prediction double, match_id long, later_price double, residual double, batch_id long"


class PriceMatchingJob:
    """A streaming forward as-of join of predictions to observed prices, persisted under ``path``.

    The join key is the configuration: all fields except the label. Each unlabeled line matches the first
    labeled line with the same key that arrives strictly later and within ``tolerance``; ties go to the
    lowest message id. Each batch looks up the stored lines for its keys within that window, so a match
    is corrected if out-of-order data contains a better one. The lookup scans a week of lines by default,
    so a trigger interval of minutes is recommended.
    """

    def __init__(
        self,
        lines: DataFrame,
        model: LinearModel,
        schema: RecordSchema,
        path: str,
        tolerance: timedelta = timedelta(7),
    ) -> None:
        require_columns(lines, [MESSAGE_ID, RECEIVED_AT])
        spark = lines.sparkSession
        self._label = F.col(schema.label)
        self._patience = tolerance // MICROSECOND
        self._keys = [name for name in schema.names if name != schema.label]
        valid_df = filter_finite_rows(
            parse_complete_lines(lines, schema), schema.features
        ).filter(~is_infinite(self._label))
        self._records = predict(valid_df, model).select(
            MESSAGE_ID, RECEIVED_AT, *schema.names, PREDICTION
        )
        self._kept = NumberedFolders(spark, f"{path}/lines")
        self._days = NumberedFolders(spark, f"{path}/days")
        self._matches = LatestTable(
            spark,
            f"{path}/matches",
            StructType.fromDDL(_MATCH_SCHEMA),
            [MESSAGE_ID],
            ["batch_id"],
        )

    def start(self, sink: Sink, run: StreamRun) -> StreamingQuery:
        """Start the query. The sink gets each unlabeled message's prediction once, in the batch it first arrives in."""
        history_sink = folder_sink(self._kept.spark, self._kept.root)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            history_sink(batch_df, batch_id)
            new_df = self._kept.read(batch_id, batch_df.schema)
            sink(
                new_df.filter(is_missing(self._label)).select(MESSAGE_ID, PREDICTION),
                batch_id,
            )
            self._matches.merge(self._news(new_df, batch_id), batch_id)

        return start_deduplicated_stream(
            self._records, [MESSAGE_ID], process_batch, run
        )

    def read(self) -> DataFrame:
        """Return each unlabeled message's prediction with the matched id, price and residual (null if unmatched)."""
        return self._matches.read().drop("batch_id")

    def _news(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for unlabeled lines that are new or have a new match in this batch."""
        arrival = F.unix_micros(RECEIVED_AT)
        min_arrival, max_arrival = (
            new_df.agg(F.min(arrival), F.max(arrival)).fillna(0).first()
        )
        batch_ids = range(
            self._first_batch_since(min_arrival - self._patience, new_df, batch_id),
            batch_id + 1,
        )
        history_df = self._kept.read_some(
            batch_ids, StructType([*new_df.schema]).add("batch_id", "long")
        )
        history_df = history_df.filter(
            arrival.between(min_arrival - self._patience, max_arrival + self._patience)
        )
        candidates_df = history_df.join(
            broadcast_if_small(new_df.select(*self._keys).distinct()), self._keys
        )

        offer = F.struct(
            arrival.alias("arrival"),
            MESSAGE_ID,
            self._label.cast("double").alias("price"),
            "batch_id",
        )
        paired_df = with_following_min(
            candidates_df,
            self._keys,
            RECEIVED_AT,
            F.when(~is_missing(self._label), offer),
            "next",
        )
        match = F.when(F.col("next.arrival") - arrival <= self._patience, F.col("next"))
        needs_upsert = (F.col("batch_id") == batch_id) | (match["batch_id"] == batch_id)
        columns = (
            PREDICTION,
            match[MESSAGE_ID],
            match["price"],
            match["price"] - F.col(PREDICTION),
        )
        updates_df = paired_df.filter(is_missing(self._label) & needs_upsert)
        return updates_df.select(
            MESSAGE_ID, *columns, F.lit(batch_id).cast("long")
        ).toDF(*self._matches.columns.names)

    def _first_batch_since(
        self, start_micros: int, new_df: DataFrame, batch_id: int
    ) -> int:
        """Update the index of each day's first batch, and return the first batch id to scan from ``start_micros``."""
        index_df = new_df.select(
            utc_day(F.col(RECEIVED_AT)).alias("day"),
            F.lit(batch_id).cast("long").alias("first"),
        )
        index_df = index_df.union(
            self._days.read(self._days.last_before(batch_id), index_df.schema)
        )
        self._days.publish(
            index_df.groupBy("day").agg(F.min("first").alias("first")).coalesce(1),
            batch_id,
        )
        in_range_df = self._days.read(batch_id, index_df.schema).filter(
            F.col("day") >= utc_day(F.timestamp_micros(F.lit(start_micros)))
        )
        return in_range_df.agg(F.coalesce(F.min("first"), F.lit(batch_id))).first()[0]
