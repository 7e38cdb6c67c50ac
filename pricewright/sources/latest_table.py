"""A merge-on-read Parquet table with one row per key, whose upsert cost scales with the batch size."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.errors import InvalidInput
from pricewright.sources.tables import NumberedFolders
from pricewright.support.folders import OwnFolder
from pricewright.support.frames import create_small_dataframe
from pricewright.support.joins import broadcast_if_small

_BUCKET = "_bucket"
_KEY_HASH = "_key_hash"
_PLACE = "_place"
_MANIFEST_SCHEMA = (
    "bucket int, base string, base_rows long, changes array<string>, change_rows long"
)


class _Bucket(NamedTuple):
    """A bucket's manifest entry: a base folder with one row per key, and the delta folders written since."""

    base: str | None = None
    base_rows: int = 0
    changes: Sequence[str] = ()
    change_rows: int = 0

    @property
    def folders(self) -> list[str]:
        return [self.base, *self.changes] if self.base else []


class LatestTable:
    """A table that keeps the latest row per key according to ``order``, with nulls treated as oldest.

    Keys are hashed into buckets. Each batch adds a delta folder to the affected buckets, and a bucket
    is compacted only once its deltas reach ``compact_at`` times its base row count. Each delta counts
    as at least ``rows_per_folder`` rows, which bounds the number of small folders. The manifest of
    current folders is published last, so each batch commits atomically.

    Folders written by this instance are retained for ``keep_batches`` batches after being superseded,
    so that in-flight reads can finish. Folders from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        buckets: int = 16,
        compact_at: float = 0.25,
        rows_per_folder: int = 10_000,
        keep_batches: int = 240,
    ) -> None:
        self.columns = columns
        self._spark = spark
        self._path = path
        self._key_hash = F.xxhash64(*keys)
        self._latest_first = Window.partitionBy(*keys).orderBy(
            *map(F.desc_nulls_last, order)
        )
        self._bucket_count = buckets
        self._compact_at = compact_at
        self._rows_per_folder = rows_per_folder
        self._keep_batches = keep_batches
        self._manifests = NumberedFolders(spark, f"{path}/manifests")
        self._own: dict[str, OwnFolder] = {}
        self._last_used: dict[str, int] = {}

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, keeping existing rows that are more recent. Can be used as a streaming sink."""
        if self._manifests.is_done(batch_id):
            return
        buckets = self._buckets(self._manifests.last_before(batch_id))
        for bucket_id, (folder, row_count) in self._write(batch_df).items():
            bucket = buckets[bucket_id]
            change_rows = bucket.change_rows + max(row_count, self._rows_per_folder)
            updated_bucket = bucket._replace(
                changes=[*bucket.changes, folder], change_rows=change_rows
            )
            buckets[bucket_id] = (
                updated_bucket if bucket.base else _Bucket(folder, row_count)
            )

        to_compact = [
            b
            for b in buckets
            if b.changes and b.change_rows >= self._compact_at * b.base_rows
        ]
        if to_compact:
            for bucket_id, base in self._write(
                self._read([folder for b in to_compact for folder in b.folders])
            ).items():
                buckets[bucket_id] = _Bucket(*base)
        manifest_df = create_small_dataframe(
            self._spark,
            [(bucket_id, *bucket) for bucket_id, bucket in enumerate(buckets)],
            _MANIFEST_SCHEMA,
        )
        self._manifests.publish(manifest_df.coalesce(1), batch_id)
        self._retire(buckets, batch_id)

    def read(self) -> DataFrame:
        """Read the latest snapshot. If the changed keys fit in a broadcast, only their rows are shuffled."""
        buckets = [
            bucket for bucket in self._buckets(self._manifests.last()) if bucket.base
        ]
        compacted_df = self._read(
            [bucket.base for bucket in buckets if not bucket.changes]
        )
        if not any(bucket.changes for bucket in buckets):
            return compacted_df
        changes_df = self._read(
            [folder for bucket in buckets for folder in bucket.changes]
        )
        changed_keys_df = broadcast_if_small(
            changes_df.select(self._key_hash.alias(_KEY_HASH)).distinct()
        )
        base_df = self._read([bucket.base for bucket in buckets if bucket.changes])
        join_condition = self._key_hash == F.col(_KEY_HASH)
        unmatched_df, matched_df = (
            base_df.join(changed_keys_df, join_condition, how)
            for how in ("anti", "semi")
        )
        return compacted_df.union(unmatched_df).union(
            self._latest(matched_df.union(changes_df))
        )

    def _buckets(self, batch_id: int | None) -> list[_Bucket]:
        if batch_id is None:
            return [_Bucket()] * self._bucket_count
        rows = sorted(self._manifests.read(batch_id, _MANIFEST_SCHEMA).collect())
        if len(rows) != self._bucket_count:
            raise InvalidInput(
                f"{self._path} has {len(rows)} buckets, not {self._bucket_count}"
            )
        return [_Bucket(*row[1:]) for row in rows]

    def _write(self, df: DataFrame) -> Mapping[int, tuple[str, int]]:
        """Write the latest row per key and return the new folder and row count of each non-empty bucket."""
        write_dir = f"rows/{uuid.uuid4().hex}"
        folders = [
            f"{write_dir}/{_BUCKET}={bucket_id}"
            for bucket_id in range(self._bucket_count)
        ]
        self._own |= {
            folder: OwnFolder(self._spark, f"{self._path}/{folder}")
            for folder in (write_dir, *folders)
        }
        latest_df = self._latest(df).withColumn(
            _BUCKET, F.pmod(self._key_hash, F.lit(self._bucket_count))
        )
        latest_df.write.partitionBy(_BUCKET).parquet(f"{self._path}/{write_dir}")
        counts_df = (
            self._spark.read.schema(latest_df.schema)
            .parquet(f"{self._path}/{write_dir}")
            .groupBy(_BUCKET)
            .count()
        )
        return {
            bucket_id: (folders[bucket_id], count)
            for bucket_id, count in counts_df.collect()
        }

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self._spark, [], self.columns)
        paths = [f"{self._path}/{folder}" for folder in folders]
        return self._spark.read.schema(self.columns).parquet(
            *paths, recursiveFileLookup=True
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Spark deduplicates each task before the shuffle, so hot keys cause no skew."""
        return (
            df.withColumn(_PLACE, F.row_number().over(self._latest_first))
            .filter(F.col(_PLACE) == 1)
            .drop(_PLACE)
        )

    def _retire(self, buckets: Sequence[_Bucket], batch_id: int) -> None:
        in_use = {
            name
            for b in buckets
            for folder in b.folders
            for name in (folder, folder.rpartition("/")[0])
        }
        for name in list(self._own):
            if name in in_use:
                self._last_used[name] = batch_id
            elif (
                name not in self._last_used
                or batch_id - self._last_used[name] > self._keep_batches
            ):
                self._last_used.pop(name, None)
                self._own.pop(name).remove()
