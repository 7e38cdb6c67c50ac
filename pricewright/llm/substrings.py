"""Exact substring deduplication: remove passages repeated in a corpus, using difference-cover anchors."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.support.arrays import ranges_to_mask
from pricewright.llm.support.columns import (
    document_key,
    unique_column_name,
    column_type_ddl,
    text_or_empty,
)
from pricewright.llm.support.tasks import (
    Columns,
    with_arrow_columns,
    map_batches,
    text_chunks,
)
from pricewright.llm.support.words import WordBatch, combine, window_hashes
from pricewright.support.folders import materialize

# Perfect difference sets keyed by period: every residue modulo the period is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter anchors repeat by chance too often to be a useful filter.
MIN_ANCHOR_WORDS = 12


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor placement that guarantees two equal windows of ``width`` words have an anchor at the same offset.

    For any two window starts, some offset smaller than the period maps both onto the difference
    cover. The anchor at that offset is short enough to fit within the window.
    """

    width: int
    period: int

    @classmethod
    def sparsest(cls, width: int) -> AnchorScheme:
        if width < 1:
            raise InvalidInput("a window needs at least one word")
        return cls(
            width,
            max(
                (p for p in DIFFERENCE_COVERS if width - p + 1 >= MIN_ANCHOR_WORDS),
                default=1,
            ),
        )

    @property
    def anchor_words(self) -> int:
        return self.width - self.period + 1

    def anchors(self, words: WordBatch) -> np.ndarray:
        """Return the word indices at which anchors start."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return np.flatnonzero(
            in_cover[words.positions % self.period] & words.has_room(self.anchor_words)
        )

    def extensions(self, words: WordBatch, anchors: pa.Array) -> np.ndarray:
        """Return a mask of the start positions of candidate windows that could match through the given anchors."""
        ends = np.flatnonzero(words.as_mask(anchors)) + 1
        lookback = np.minimum(words.positions[ends - 1] + 1, self.period)
        return ranges_to_mask(ends - lookback, ends, len(words)) & words.has_room(
            self.width
        )


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word in a repeated window, adding ``kept_text``, ``n_words`` and ``n_removed``.

    A window is ``width`` consecutive words, split on ASCII whitespace. Duplicates are detected on the full
    input and every occurrence is removed, including repeats within a document. Other text is unchanged.

    Only anchors, about a quarter of the positions, are shuffled for the whole corpus. Each repeated
    anchor is extended to the windows that contain it, and those are counted by a 128-bit hash.
    There are no pairwise comparisons, so a passage may be shared by any number of documents.

    Null text yields an empty ``kept_text``, and text shorter than a window keeps all its words.
    Duplicate rows count as repeats, ids may be null or duplicated, and empty input returns an empty
    DataFrame. Input columns with the same name as an output column are replaced.
    """
    anchoring = AnchorScheme.sparsest(width)
    doc_hash_col, anchors_col, unique_windows_col = (
        unique_column_name(docs, name) for name in ("address", "anchors", "lone")
    )
    hashed_docs = docs.withColumn(doc_hash_col, F.xxhash64(document_key()))

    # Documents with colliding hashes receive each other's anchors, which only adds candidate windows.
    shared_anchors = materialize(
        _find_shared_anchors(
            hashed_docs.select(text_or_empty(), doc_hash_col), anchoring
        ),
        "shared-anchors",
    )
    with_anchors = hashed_docs.join(
        shared_anchors.toDF(doc_hash_col, anchors_col), doc_hash_col, "left"
    )
    candidates = with_anchors.filter(F.col(anchors_col).isNotNull()).select(
        text_or_empty(), anchors_col, document_key().alias("key")
    )
    with_unique_windows = with_anchors.join(
        _find_unique_windows(candidates, anchoring).toDF(
            doc_hash_col, unique_windows_col
        ),
        doc_hash_col,
        "left",
    )

    unique_positions = F.flatten(
        F.filter(unique_windows_col, lambda entry: entry["key"] == document_key())[
            "positions"
        ]
    )
    schema = "kept_text string, n_words long, n_removed long"
    deduplicated = with_arrow_columns(
        with_unique_windows,
        functools.partial(_remove_repeated_windows, anchoring),
        schema,
        text_or_empty(),
        F.col(anchors_col),
        unique_positions,
    )
    return deduplicated.drop(doc_hash_col, anchors_col, unique_windows_col)


def _find_shared_anchors(texts: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Return the positions of anchors that occur more than once, grouped by document hash (``address``)."""
    schema = "hash long, address long, position int, is_shared boolean"
    anchors = map_batches(
        texts,
        lambda batches: (_extract_anchors(anchoring, batch) for batch in batches),
        schema,
    )
    is_shared = F.col("is_shared") | (F.count("*").over(Window.partitionBy("hash")) > 1)
    shared_anchors = anchors.withColumn("is_shared", is_shared).filter("is_shared")
    return shared_anchors.groupBy("address").agg(
        F.collect_set("position").alias("positions")
    )


def _extract_anchors(anchoring: AnchorScheme, batch: pa.RecordBatch) -> Columns:
    """Extract a batch's anchors, salting all but the first occurrence of each hash to avoid skew."""
    parts = []
    for texts, doc_hashes in text_chunks(*batch.columns):
        words = WordBatch(texts)
        starts = anchoring.anchors(words)
        word_hashes = words.hashes()
        hashes = functools.reduce(
            combine,
            (word_hashes[starts + offset] for offset in range(anchoring.anchor_words)),
        )
        parts.append(
            (
                hashes.view(np.int64),
                doc_hashes.to_numpy()[words.text_of[starts]],
                words.positions[starts],
            )
        )
    hashes, doc_hashes, positions = np.concatenate(parts, axis=1)

    _, first_indices, counts = np.unique(hashes, return_index=True, return_counts=True)
    salted = combine(
        (hashes ^ doc_hashes).view(np.uint64), np.arange(len(hashes), dtype=np.uint64)
    ).view(np.int64)
    is_shared = np.ones(len(hashes), bool)
    salted[first_indices], is_shared[first_indices] = hashes[first_indices], counts > 1
    return salted, doc_hashes, positions.astype(np.int32), is_shared


def _find_unique_windows(candidates: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Return each document's candidate windows that occur only once, grouped by document hash (``address``).

    Finding unique windows instead of repeated ones avoids a join back to each window's occurrences,
    so duplicates of a common passage are aggregated map-side.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for texts, anchors, keys in text_chunks(*batch.columns):
                words = WordBatch(texts)
                starts = np.flatnonzero(anchoring.extensions(words, anchors))
                hash_halves = (
                    window_hashes(words.hashes(seed), anchoring.width)[starts].view(
                        np.int64
                    )
                    for seed in (1, 2)
                )
                yield *hash_halves, *keys.take(
                    words.text_of[starts]
                ).flatten(), words.positions[starts].astype(np.int32)

    schema = f"high long, low long, id {column_type_ddl(candidates, 'key.id')}, text_hash long, position int"
    location_aggs = [
        F.min(name).alias(name) for name in ("id", "text_hash", "position")
    ]
    window_counts = (
        map_batches(candidates, extract_windows, schema)
        .groupBy("high", "low")
        .agg(F.count("*").alias("n"), *location_aggs)
    )
    unique_windows = window_counts.filter(F.col("n") == 1).select(
        F.struct("id", "text_hash").alias("key"), "position"
    )
    by_doc_hash = unique_windows.withColumn("address", F.xxhash64("key")).repartition(
        "address"
    )
    by_document = by_doc_hash.groupBy("address", "key").agg(
        F.collect_list("position").alias("positions")
    )
    return by_document.groupBy("address").agg(
        F.collect_list(F.struct("key", "positions"))
    )


def _remove_repeated_windows(
    anchoring: AnchorScheme, texts: pa.Array, anchors: pa.Array, lone: pa.Array
) -> Columns:
    words = WordBatch(texts)
    repeated_starts = np.flatnonzero(
        anchoring.extensions(words, anchors) & ~words.as_mask(lone)
    )
    is_removed = ranges_to_mask(
        repeated_starts, repeated_starts + anchoring.width, len(words)
    )
    return (
        words.without(is_removed),
        words.counts,
        np.bincount(words.text_of[is_removed], minlength=len(texts)),
    )
