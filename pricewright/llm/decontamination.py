"""Find and remove benchmark text in training documents, using a broadcast hash set of the benchmark's n-grams."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.support.arrays import (
    chunks,
    ranges_to_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from pricewright.llm.support.columns import (
    TEXT,
    wrap_documents,
    document_key,
    unwrap_documents,
    unique_column_name,
    text_or_empty,
)
from pricewright.llm.support.tasks import CHUNK_BYTES, Columns, with_arrow_columns
from pricewright.llm.support.words import (
    LOWER_ALPHANUMERIC_TABLE,
    WordBatch,
    window_hashes,
)
from pricewright.support.folders import materialize

ITEM_ID = "item_id"

# Maximum bytes of benchmark text per broadcast. The resulting index is about nine times as large.
SHARD_BYTES = 16 * 1024 * 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Scan each document in full and flag the words covered by an n-gram of a benchmark item (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``width`` consecutive words of an item, or the entire item if it is shorter. Adds ``n_words``,
    ``hit_words`` (matched word positions), ``item_ids`` (sorted, distinct strings) and ``contaminated``,
    replacing any input columns with the same names.

    Null or empty text has no words in either input. Items with a null id still match but are omitted from
    ``item_ids``. Duplicate documents get identical results, an empty benchmark flags nothing, and empty
    ``docs`` produces empty output.

    The documents are not shuffled if the benchmark fits in ``shard_bytes``. A larger benchmark is split
    into shards of about that size, each requiring one scan, and the hits are joined back to the documents.
    """
    if width < 1:
        raise InvalidInput("a window needs at least one word")
    items = benchmark.select(
        F.col(ITEM_ID).cast("string").alias(ITEM_ID), text_or_empty().alias(TEXT)
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", ITEM_ID, TEXT)))).first()[0]
        or 0
    )
    if total_bytes <= shard_bytes:
        scanned_df = _scan(docs, _broadcast_index(items, width))
    else:
        scanned_df = _scan_in_shards(
            docs, items, width, math.ceil(total_bytes / shard_bytes)
        )
    return scanned_df.withColumn("contaminated", F.size("hit_words") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input columns."""
    scanned_df = find_contamination(wrap_documents(docs), benchmark, width, shard_bytes)
    return scanned_df.filter(~F.col("contaminated")).select("document.*")


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return all documents with the spans flagged by ``find_contamination`` removed. Clean documents are unchanged."""

    def remove_spans(texts: pa.Array, hit_words: pa.Array) -> Columns:
        words = WordBatch(texts, LOWER_ALPHANUMERIC_TABLE)
        return [words.without(words.as_mask(hit_words))]

    scanned_df = find_contamination(wrap_documents(docs), benchmark, width, shard_bytes)
    contaminated_text = F.when(F.col("contaminated"), text_or_empty()).otherwise("")
    cleaned_text = F.when(F.col("contaminated"), F.col("rest")).otherwise(F.col(TEXT))
    cleaned_df = with_arrow_columns(
        scanned_df, remove_spans, "rest string", contaminated_text, F.col("hit_words")
    )
    return unwrap_documents(cleaned_df, cleaned_text)


class WindowIndex:
    """An index of distinct benchmark n-grams, sorted by hash, with their text and the items that contain them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, width: int) -> None:
        self._item_ids = pc.unique(item_ids).drop_null().sort()
        item_idx = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        words = WordBatch(texts, LOWER_ALPHANUMERIC_TABLE)
        widths = np.minimum(words.counts, width)[words.text_of]
        starts = np.flatnonzero(words.positions + widths <= words.counts[words.text_of])
        widths = widths[starts]
        self._widths = np.unique(widths).tolist()

        word_hashes = words.hashes()
        hashes = np.empty(len(starts), np.uint64)
        for ngram_width in self._widths:
            hashes[widths == ngram_width] = window_hashes(word_hashes, ngram_width)[
                starts[widths == ngram_width]
            ]
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        widths = widths[order]
        spans = np.stack((words.offsets[starts], words.offsets[starts + widths]))

        same_hash = np.flatnonzero(hashes[1:] == hashes[:-1])
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[same_hash + 1] = ~_equal_spans(
            words.data, spans[:, same_hash], words.data, spans[:, same_hash + 1]
        )
        self._data = words.data
        self._hashes = hashes[is_distinct]
        self._spans = spans[:, is_distinct]
        self._items = item_idx[words.text_of[starts]]
        self._item_offsets = np.append(np.flatnonzero(is_distinct), len(hashes))

        # A single-hash Bloom filter rejects most document n-grams before the binary search.
        self._may_hold = np.zeros(
            max(1 << 20, 8 << len(self._hashes).bit_length()), bool
        )
        self._may_hold[self._slots(self._hashes)] = True

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = WordBatch(texts, LOWER_ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        matches = [self._occurrences(words, hashes, width) for width in self._widths]
        starts, ends, ngram_idx = np.concatenate(
            [np.empty((3, 0), np.int64), *matches], axis=1
        )
        hit_words = words.as_positions(ranges_to_mask(starts, ends, len(words)))
        return (
            words.counts,
            hit_words,
            self._items_by_text(words.text_of[starts], ngram_idx, len(texts)),
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._may_hold) - 1)

    def _occurrences(
        self, words: WordBatch, word_hashes: np.ndarray, width: int
    ) -> np.ndarray:
        """Return each match's (start, end) word offsets and n-gram index. Compares bytes to rule out hash collisions."""
        hashes = window_hashes(word_hashes, width)
        starts = np.flatnonzero(
            self._may_hold[self._slots(hashes)] & words.has_room(width)[: len(hashes)]
        )
        lower_bounds = np.searchsorted(self._hashes, hashes[starts])
        counts = np.searchsorted(self._hashes, hashes[starts], "right") - lower_bounds
        starts = np.repeat(starts, counts)
        ngram_idx = concat_ranges(lower_bounds, counts)
        candidates = np.stack((starts, starts + width, ngram_idx))
        is_match = _equal_spans(
            words.data,
            words.offsets[candidates[:2]],
            self._data,
            self._spans[:, ngram_idx],
        )
        return candidates[:, is_match]

    def _items_by_text(
        self, text_idx: np.ndarray, ngram_idx: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_idx, ngram_idx = _distinct_pairs(text_idx, ngram_idx)
        counts = self._item_offsets[ngram_idx + 1] - self._item_offsets[ngram_idx]
        text_idx = np.repeat(text_idx, counts)
        item_idx = self._items[concat_ranges(self._item_offsets[ngram_idx], counts)]
        text_idx, item_idx = _distinct_pairs(
            text_idx[item_idx >= 0], item_idx[item_idx >= 0]
        )
        return to_list_array(
            self._item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(n_texts + 1)),
        )


def _broadcast_index(items: DataFrame, width: int) -> Broadcast[WindowIndex]:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    return items.sparkSession.sparkContext.broadcast(
        WindowIndex(item_ids, texts, width)
    )


def _scan(docs: DataFrame, index: Broadcast[WindowIndex]) -> DataFrame:
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return with_arrow_columns(
        docs, lambda texts: index.value.scan(texts), schema, text_or_empty()
    )


def _scan_in_shards(
    docs: DataFrame, items: DataFrame, width: int, n_shards: int
) -> DataFrame:
    """Scan once per shard, materializing the hits of all but one so executors hold only one index at a time."""
    join_key = unique_column_name(docs, "key")
    prior_hits_col = unique_column_name(docs, "earlier")

    def broadcast_shard(shard: int) -> Broadcast[WindowIndex]:
        return _broadcast_index(
            items.filter(F.pmod(F.xxhash64(ITEM_ID, TEXT), F.lit(n_shards)) == shard),
            width,
        )

    def merge_hits(name: str) -> Column:
        all_hits = F.coalesce(
            F.concat(F.flatten(F.col(prior_hits_col)[name]), name), F.col(name)
        )
        return F.sort_array(F.array_distinct(all_hits))

    keyed_df = docs.withColumn(join_key, document_key())
    hit_dfs = []
    for shard in range(1, n_shards):
        index = broadcast_shard(shard)
        scanned_df = _scan(keyed_df.select(join_key, TEXT), index).filter(
            F.size("hit_words") > 0
        )
        hit_dfs.append(
            materialize(
                scanned_df.select(
                    join_key, F.struct("hit_words", "item_ids").alias("hits")
                ),
                "benchmark-hits",
            )
        )
        index.destroy()
    doc_hits_df = (
        functools.reduce(DataFrame.union, hit_dfs)
        .groupBy(join_key)
        .agg(F.collect_set("hits").alias(prior_hits_col))
    )
    scanned_df = _scan(keyed_df.join(doc_hits_df, join_key, "left"), broadcast_shard(0))
    return scanned_df.withColumns(
        {name: merge_hits(name) for name in ("hit_words", "item_ids")}
    ).drop(join_key, prior_hits_col)


def _equal_spans(
    left: np.ndarray, left_spans: np.ndarray, right: np.ndarray, right_spans: np.ndarray
) -> np.ndarray:
    """Compare corresponding non-empty (start, end) spans of two buffers for byte equality."""
    lengths = left_spans[1] - left_spans[0]
    is_equal = lengths == right_spans[1] - right_spans[0]
    candidates = np.flatnonzero(is_equal)
    for chunk in chunks(lengths[candidates], CHUNK_BYTES):
        idx = candidates[chunk]
        bytes_equal = (
            left[concat_ranges(left_spans[0, idx], lengths[idx])]
            == right[concat_ranges(right_spans[0, idx], lengths[idx])]
        )
        is_equal[idx] = np.logical_and.reduceat(
            bytes_equal, lengths_to_offsets(lengths[idx])[:-1]
        )
    return is_equal


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) | right), 1 << 32)
