"""Near-duplicate detection: SimHash fingerprints, joined on Golay-code fuzzy keys and verified by Hamming distance."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.golay import FuzzyKeys, bit_flip_masks
from pricewright.llm.support.columns import DOC_ID, TEXT, document_key, text_or_empty
from pricewright.llm.support.components import (
    LINK_SCHEMA,
    connected_components,
    contract_to_stars,
)
from pricewright.llm.support.tasks import (
    Columns,
    with_arrow_columns,
    map_batches,
    repartition_for_compute,
)
from pricewright.support.folders import Scratch, materialize
from pricewright.support.joins import join_lookup

FINGERPRINT = "fingerprint"
HASH_SEED = 42

# Up to this size, comparing a fingerprint with its whole bucket costs about as much as shuffling the fingerprint.
MAX_BUCKET_SIZE = 1024

# A single task generates all keys for an exact part whose fingerprints fit in this many buckets (about 2 MB of keys).
_BUCKETS_PER_PART = 4

_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1024
_KEY_BATCH_SIZE = 10_000

type _Pairs = tuple[np.ndarray, np.ndarray]
type _Verifier = Callable[[Iterable[pa.RecordBatch]], Iterator[Columns]]


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of each full text, as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words are
    split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle,
    and null or blank text has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise InvalidInput("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.frombuffer(packed, np.int64)]

    return with_arrow_columns(
        docs, compute_fingerprints, f"{FINGERPRINT} long", text_or_empty()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, so null and blank texts
    form one group. Rows with null ids are linked as usual, but ``component_id`` is null only when
    every id in the group is null. Duplicate rows are preserved, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        F.col("key.id").alias(DOC_ID),
        FINGERPRINT,
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with its columns unchanged.

    The row with the smallest id is kept. Ties are broken by row content, so the result does not
    depend on input order.
    """
    is_canonical = F.col("key") == F.col("first")
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter(is_canonical)
        .select("key")
        .distinct()
    )
    # Match the join key type exactly, including nullability, so the join reuses the window's shuffle of the texts.
    key = document_key().cast(canonical_keys.schema["key"].dataType)
    keyed = docs.select(key.alias("key"), F.struct("*").alias("document"))
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("document").dropFields(TEXT).cast("string")
    )
    deduplicated = keyed.withColumn("rank", F.row_number().over(dedup_window)).filter(
        F.col("rank") == 1
    )
    return deduplicated.join(canonical_keys, "key").select("document.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (high, low) links whose connected components are the near-duplicate groups of distinct fingerprints.

    Fingerprints are bucketed by fuzzy key, and each pair counts in only one of its shared buckets.
    A dense cluster of near duplicates can push a bucket past ``max_bucket``. Its members are then
    rekeyed by every value within half of ``max_distance``, rounded up. Near duplicates always share
    such a value, and the new bucket size is bounded by the number of such keys per fingerprint.
    """
    fuzzy_keys = FuzzyKeys(max_distance)
    verify = functools.partial(
        _verify_bucket_links, max_distance, max_bucket, fuzzy_keys.meeting_keys
    )
    links = scratch.table(
        _find_fuzzy_links(
            fingerprints, fuzzy_keys, verify, _BUCKETS_PER_PART * max_bucket, scratch
        )
    )
    overflow = links.filter(F.col("high") == F.col("low")).select("high")
    if overflow.isEmpty():
        return links

    half_distance_masks = bit_flip_masks(64, (max_distance + 1) // 2)
    buckets = _partition_by_bucket(
        overflow.distinct(), functools.partial(_apply_bit_flips, half_distance_masks)
    )
    verify = functools.partial(
        _verify_bucket_links, max_distance, len(half_distance_masks), None
    )
    return links.filter(F.col("high") != F.col("low")).union(
        map_batches(buckets, verify, LINK_SCHEMA)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and canonical key (``first``). Singleton groups need no lookup entry."""
    keyed = docs.select(document_key().alias("key"), TEXT)
    fingerprinted = materialize(
        with_fingerprints(keyed, shingle_words).drop(TEXT), "fingerprints"
    )
    sort_key = F.struct(
        F.col("key.id").isNull().alias("lacks_id"), "key.id", "key.text_hash"
    )
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        fingerprint_stats = scratch.table(
            fingerprinted.groupBy(FINGERPRINT).agg(
                F.min(sort_key).alias("first"), F.count("*").alias("copies")
            )
        )
        roots = connected_components(
            link_fingerprints(
                fingerprint_stats.select(FINGERPRINT), max_distance, scratch
            ),
            scratch,
        )
        members = fingerprint_stats.join(
            roots.withColumnRenamed("node", FINGERPRINT), FINGERPRINT, "left"
        )
        members = members.filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        members = scratch.table(
            members.withColumn("root", F.coalesce("root", FINGERPRINT))
        )
        groups = members.groupBy("root").agg(
            F.min("first").alias("first"), F.count("*").alias("size")
        )
        labelled = join_lookup(
            members.drop("first"), scratch.table(groups), "root", "size"
        )
        labels = materialize(labelled.drop("root", "size"), "near-duplicate-groups")
    canonical_key = F.coalesce(F.col("first").dropFields("lacks_id"), "key").alias(
        "first"
    )
    return join_lookup(fingerprinted, labels, FINGERPRINT, "copies").select(
        "key", FINGERPRINT, canonical_key
    )


def _find_fuzzy_links(
    fingerprints: DataFrame,
    fuzzy_keys: FuzzyKeys,
    verify: _Verifier,
    max_part_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Bucket fingerprints by fuzzy key and return the links produced by ``verify``.

    Members of a bucket share an exact part, so each fingerprint is shuffled once per part and its far
    more numerous keys are generated after the shuffle. A skewed part with more than ``max_part_size``
    fingerprints would overload one task, so its keys are generated first and spread across all tasks.
    """

    def verify_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for parts, members in _rebatch_by_bucket(
            _slice_batches(batches), max_part_size
        ):
            keys, key_fingerprints = fuzzy_keys.all_keys(members, parts)
            buckets = pa.table({"key": keys, FINGERPRINT: key_fingerprints}).take(
                np.argsort(keys)
            )
            yield from verify(buckets.to_batches(_KEY_BATCH_SIZE))

    fingerprint = fingerprints[0]
    exact_parts = F.array_distinct(
        F.array(*[fingerprint.bitwiseAND(mask) for mask in fuzzy_keys.exact_masks])
    )
    exploded = fingerprints.select(
        fingerprint.alias(FINGERPRINT), F.explode(exact_parts).alias("part")
    )
    skewed_parts = scratch.table(
        exploded.groupBy("part").count().filter(F.col("count") > max_part_size)
    )
    counted = join_lookup(exploded, skewed_parts, "part", "count")
    unskewed = counted.filter(F.col("count").isNull()).select("part", FINGERPRINT)
    skewed = counted.filter(F.col("count").isNotNull()).select(FINGERPRINT, "part")
    unskewed_links = map_batches(
        repartition_for_compute(unskewed, "part").sortWithinPartitions("part"),
        verify_parts,
        LINK_SCHEMA,
    )
    return unskewed_links.union(
        map_batches(
            _partition_by_bucket(skewed, fuzzy_keys.all_keys), verify, LINK_SCHEMA
        )
    )


def _partition_by_bucket(
    fingerprints: DataFrame, key_func: Callable[..., _Pairs]
) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches):
            yield key_func(*(column.to_numpy() for column in batch.columns))

    keyed = map_batches(fingerprints, generate_keys, f"key long, {FINGERPRINT} long")
    return keyed.repartition("key").sortWithinPartitions("key")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            yield batch.slice(start, _FINGERPRINT_BATCH_SIZE)


def _apply_bit_flips(masks: np.ndarray, fingerprints: np.ndarray) -> _Pairs:
    return (fingerprints[:, None] ^ masks).ravel(), np.repeat(fingerprints, len(masks))


def _verify_bucket_links(
    max_distance: int,
    max_bucket: int,
    meeting_keys: Callable[[np.ndarray, np.ndarray], np.ndarray] | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield links within buckets of up to ``max_bucket`` members. Flag members of larger buckets with self-links."""
    for keys, fingerprints in _rebatch_by_bucket(batches, max_bucket):
        sizes = np.diff(
            np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        )
        is_oversized = np.repeat(sizes > max_bucket, sizes)
        overflow = np.unique(fingerprints[is_oversized])
        yield overflow, overflow

        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left_indices, right_indices = _find_near_pairs(
            fingerprints, np.flatnonzero(~is_oversized), bucket_ends, max_distance
        )
        left = fingerprints[left_indices]
        right = fingerprints[right_indices]
        in_assigned_bucket = (
            meeting_keys(left, right) == keys[left_indices]
            if meeting_keys
            else slice(None)
        )
        yield contract_to_stars(left[in_assigned_bucket], right[in_assigned_bucket])


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], max_bucket: int
) -> Iterator[np.ndarray]:
    """Rebatch sorted (keys, fingerprints) so each bucket in a batch is complete or has over ``max_bucket`` members."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            (pending, [column.to_numpy() for column in batch.columns]), axis=1
        )
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        if rows.shape[1] - last_bucket_start > max_bucket:
            ready, pending = rows, rows[:, -max_bucket - 1 :]
        else:
            ready = rows[:, :last_bucket_start]
            pending = rows[:, last_bucket_start:]
        if ready.size:
            yield ready
    if pending.size:
        yield pending


def _find_near_pairs(
    fingerprints: np.ndarray,
    indices: np.ndarray,
    bucket_ends: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return index pairs within ``max_distance``, comparing each row with later rows in its bucket offset by offset."""
    unsigned = fingerprints.view(np.uint64)
    pairs = [np.empty((2, 0), np.int64)]
    for offset in itertools.count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            break
        matches = indices[
            np.bitwise_count(unsigned[indices] ^ unsigned[indices + offset])
            <= max_distance
        ]
        pairs.append((matches, matches + offset))
    return np.concatenate(pairs, axis=1)
