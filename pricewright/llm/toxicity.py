"""A toxicity classifier: sparse logistic regression over hashed unigrams, bigrams and skip-grams."""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.ftrl import FtrlLearner, FtrlSettings, logistic
from pricewright.llm.support.columns import (
    DOC_ID,
    TEXT,
    unique_column_name,
    text_or_empty,
)
from pricewright.llm.support.tasks import (
    Columns,
    with_arrow_columns,
    map_groups,
    text_chunks,
)
from pricewright.llm.support.words import LOWER_ALPHANUMERIC_TABLE, WordBatch, combine
from pricewright.sources.tables import read_table, write_table
from pricewright.support.folders import Scratch
from pricewright.support.frames import create_small_dataframe

TOXIC = "toxic"

_MODEL_SCHEMA = (
    "features struct<bits int, max_skip int, pair_value double>, "
    "slots array<long>, weights array<double>, intercept double"
)


@dataclass(frozen=True)
class HashedFeatures:
    """Hashed presence features for words and word pairs, lowercased and stripped of ASCII punctuation.

    Pairs are adjacent or separated by up to ``max_skip`` words. They hash into a separate range of ``2 ** bits``
    slots, so the many pairs in a long text cannot collide with a heavily weighted word.
    """

    bits: int = 22
    max_skip: int = 2
    pair_value: float = 0.5

    @property
    def size(self) -> int:
        return 2 << self.bits

    def values(self, slots: np.ndarray) -> np.ndarray:
        return np.where(slots >> self.bits, self.pair_value, 1.0)

    def present(
        self, texts: pa.Array, slot_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, slot) pairs in ascending order, optionally filtered by ``slot_mask``."""
        words = WordBatch(pc.utf8_lower(texts), LOWER_ALPHANUMERIC_TABLE)
        hashes = words.hashes()

        def encode_keys(start_indices: np.ndarray, slots: np.ndarray) -> np.ndarray:
            selection = slice(None) if slot_mask is None else slot_mask[slots]
            return (
                words.text_of[start_indices[selection]] * self.size + slots[selection]
            )

        key_arrays = [encode_keys(np.arange(len(words)), self._slots(hashes))]
        for skip in range(self.max_skip + 1):
            start_indices = np.flatnonzero(words.has_room(skip + 2))
            pair_hashes = combine(
                hashes[start_indices] + np.uint64(skip > 0),
                hashes[start_indices + skip + 1],
            )
            key_arrays.append(
                encode_keys(start_indices, self._slots(pair_hashes) | (1 << self.bits))
            )
        keys = np.sort(np.concatenate(key_arrays))
        return np.divmod(keys[np.diff(keys, prepend=-1) > 0], self.size)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_per_class`` caps the number of labelled documents sampled per class.

    Each task trains on about ``shard_bytes`` of text per class. ``toxic_importance`` is the weight of a
    false negative relative to a false positive. Each step drops a ``dropout`` fraction of a toxic
    example's features; otherwise a rare insult that co-occurs with a common one would never be learned.
    """

    max_per_class: int = 25_000
    shard_bytes: int = 12 * 1024 * 1024
    epochs: int = 6
    toxic_importance: float = 2.0
    dropout: float = 0.4
    features: HashedFeatures = HashedFeatures()
    ftrl: FtrlSettings = FtrlSettings()


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse model storing only the slots with nonzero weight after L1 regularization (at most ``features.size``)."""

    features: HashedFeatures
    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        has_weight = np.zeros(self.features.size, bool)
        has_weight[self.slots] = True
        text_indices, slots = self.features.present(texts, has_weight)
        terms = self.weights[np.searchsorted(self.slots, slots)] * self.features.values(
            slots
        )
        return logistic(self.intercept + np.bincount(text_indices, terms, len(texts)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        row = (
            asdict(self.features),
            self.slots.tolist(),
            self.weights.tolist(),
            self.intercept,
        )
        write_table(create_small_dataframe(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load the latest model version from ``path``."""
        row = read_table(spark, path).first()
        features = HashedFeatures(**row.features.asDict())
        return cls(
            features,
            np.array(row.slots, np.int64),
            np.array(row.weights),
            row.intercept,
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model with FTRL on a bounded sample of the documents labelled in ``labels_df`` (``doc_id``, ``toxic``).

    The sample is sharded by a hash of the ID. Every shard gets examples of both classes, so the
    minority class is replicated across shards. Shards train in parallel and their weights are averaged,
    which produces the same model on any cluster.

    Null IDs and null labels are ignored. An ID with conflicting labels counts as toxic, and one with
    multiple texts uses the lexicographically greatest. Other columns are ignored. With no training
    examples, every text scores 0.5.
    """
    features = training.features
    with Scratch(docs_df.sparkSession, "toxicity") as scratch:
        sharded_df = _assign_shards(
            _sample_per_class(docs_df, labels_df, training.max_per_class, scratch),
            training.shard_bytes,
        )
        weights_df = map_groups(
            sharded_df,
            "shard",
            functools.partial(_train_shard, training),
            "slot long, weight double",
        )
        ordered_sum = F.aggregate(
            F.sort_array(F.collect_list("weight")), F.lit(0.0), lambda acc, x: acc + x
        )
        totals = (
            weights_df.groupBy("slot")
            .agg(ordered_sum, F.count("*"))
            .toArrow()
            .sort_by("slot")
        )
    slots, weight_sums, shard_counts = (column.to_numpy() for column in totals.columns)
    if not len(slots):
        return ToxicityModel(features, slots, weight_sums, 0.0)
    # Every shard emits the intercept in the last slot, so its count is the number of shards.
    weights = weight_sums / shard_counts[-1]
    return ToxicityModel(features, slots[:-1], weights[:-1], float(weights[-1]))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a toxicity score from 0 to 1 for each row's full text.

    Null or empty text is scored from the intercept alone. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs_df,
        lambda texts: [broadcast_model.value.scores(texts)],
        f"`{output_col}` double",
        text_or_empty(),
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    score_col = unique_column_name(docs_df, "score")
    return (
        score_toxicity(docs_df, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_per_class(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int, scratch: Scratch
) -> DataFrame:
    """Return (doc_id, toxic, text) for the labelled documents with the lowest ID hashes in each class."""
    labelled_df = labels_df.groupBy(DOC_ID).agg(
        F.max(F.col(TOXIC).cast("boolean")).alias(TOXIC)
    )
    labelled_df = scratch.table(
        labelled_df.join(docs_df.select(DOC_ID).distinct(), DOC_ID)
    )
    class_counts = dict(labelled_df.groupBy(TOXIC).count().collect())

    def sample_class(label: bool) -> DataFrame:
        """Sample one class, prefiltering to a generous hash range because a single task merges every task's top rows."""
        fraction = (2 * max_per_class + 100) / class_counts.get(label, 1)
        candidates_df = labelled_df.filter(
            (F.col(TOXIC) == label) & (F.xxhash64(DOC_ID) / 2.0**64 + 0.5 <= fraction)
        )
        return candidates_df.orderBy(F.xxhash64(DOC_ID), DOC_ID).limit(max_per_class)

    sample_df = docs_df.select(DOC_ID, TEXT).join(
        F.broadcast(sample_class(True).union(sample_class(False))), DOC_ID
    )
    return scratch.table(
        sample_df.groupBy(DOC_ID, TOXIC).agg(F.max(text_or_empty()).alias(TEXT))
    )


def _assign_shards(sample_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Return one row per example and assigned shard, repeating the smaller class's splits to cover all shards."""
    class_bytes = dict(
        sample_df.groupBy(TOXIC).agg(F.sum(F.octet_length(TEXT))).collect()
    )
    toxic_splits, non_toxic_splits = (
        max(1, math.ceil(class_bytes.get(label, 0) / shard_bytes))
        for label in (True, False)
    )
    num_splits = F.when(F.col(TOXIC), toxic_splits).otherwise(non_toxic_splits)
    last_shard = F.lit(max(toxic_splits, non_toxic_splits) - 1)
    return sample_df.withColumn(
        "shard",
        F.explode(
            F.sequence(F.pmod(F.hash(DOC_ID), num_splits), last_shard, num_splits)
        ),
    )


def _train_shard(training: TrainingConfig, shard: pa.Table) -> Columns:
    features, examples = training.features, []
    for (texts,) in itertools.chain.from_iterable(map(text_chunks, shard[TEXT].chunks)):
        text_indices, slots = features.present(texts)
        examples += np.split(
            slots.astype(np.int32),
            np.searchsorted(text_indices, np.arange(1, len(texts))),
        )
    labels = shard[TOXIC].to_pylist()

    learner = FtrlLearner(features.size, training.ftrl)
    rng = np.random.default_rng(shard["shard"][0].as_py())
    for _ in range(training.epochs):
        for index in rng.permutation(pc.sort_indices(shard[DOC_ID]).to_numpy()):
            slots, is_toxic = examples[index], labels[index]
            if is_toxic:
                slots = slots[rng.random(len(slots)) >= training.dropout]
            learner.learn(
                slots,
                features.values(slots),
                is_toxic,
                training.toxic_importance if is_toxic else 1.0,
            )
    return learner.solution()
