"""Train/test splitting without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.text import join_fields
from pricewright.schema import RecordSchema

# Default split: 80 of 100 buckets go to the training set, with seed 42.
BUCKETS = 100
TRAIN_PERCENT = 80
SEED = 42

BUCKET = "split_bucket"
IS_TRAIN = "is_train"


@dataclass(frozen=True)
class Split:
    """A DataFrame whose ``is_train`` flag defines disjoint training and test sets."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training rows, with their original columns."""
        return self.rows.filter(F.col(IS_TRAIN)).drop(BUCKET, IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test rows, with their original columns."""
        return self.rows.filter(~F.col(IS_TRAIN)).drop(BUCKET, IS_TRAIN)


def hash_bucket(key: Column, seed: int = SEED) -> Column:
    """Return a deterministic bucket from 0 to 99 that depends only on the key and seed.

    The bucket is the first eight hex digits of MD5("<seed>:<key>") modulo 100, so other tools can reproduce it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % BUCKETS).cast(
        "int"
    )


def content_key(schema: RecordSchema) -> Column:
    """Derive a key from field values for records without an ID. Duplicates share it, so cannot leak across a split."""
    return join_fields(schema.names, gap="")


def keyed_split(
    df: DataFrame, key: Column, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Split:
    """Split by a hash of the key. Assignments are stable across clusters and as the table grows."""
    bucketed_df = df.withColumn(BUCKET, hash_bucket(key, seed))
    return Split(bucketed_df.withColumn(IS_TRAIN, F.col(BUCKET) < train_percent))


def random_split(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Split:
    """Split by sampling each row independently, flagging the same sets as ``DataFrame.randomSplit`` in one pass.

    Sorting within partitions keeps assignments deterministic across task retries. The result still depends
    on the input partitioning, so prefer ``keyed_split`` when the split must be stable across runs.
    """
    sorted_df = df.sortWithinPartitions(*df.columns)
    return Split(sorted_df.withColumn(IS_TRAIN, F.rand(seed) < train_percent / BUCKETS))
