"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.bins import Bin, best_fit_decreasing, improve_packing
from pricewright.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from pricewright.llm.support.columns import (
    DOC_ID,
    unique_column_name,
    column_type_ddl,
    text_or_empty,
)
from pricewright.llm.support.tasks import Columns, map_batches, map_groups, text_chunks
from pricewright.llm.tokens import TOKEN_TYPE, shared_encoder
from pricewright.support.folders import materialize

# Approximate number of pieces that a task packs as one group.
GROUP_SIZE = 20_000

# Maximum fraction of a group's pieces carried over to the next pass. This bounds the number of passes.
_REPACK_FRACTION = 0.125

_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, is_open boolean"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    The result has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``eos_id``. Every row is tokenized regardless of its id, and other columns are ignored. The
    tokenizer file is read on the driver and broadcast to the executors. Special tokens that appear
    literally in a text are encoded as their special ids, matching the tokenizer's own behaviour.
    """
    if capacity < 1:
        raise InvalidInput("a sequence needs room for at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for texts, doc_ids in text_chunks(*batch.columns):
                token_ids, offsets = shared_encoder(tokenizer_broadcast.value).encode(
                    texts
                )
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = lengths_to_parent_indices(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    doc_lengths[doc_indices] - piece_indices * capacity, capacity
                )
                data = to_binary_array(
                    np.insert(token_ids, offsets[1:], eos_id),
                    lengths_to_offsets(lengths) * TOKEN_TYPE.itemsize,
                )
                yield doc_ids.take(doc_indices), piece_indices.astype(
                    np.int32
                ), piece_indices * capacity, lengths, data

    schema = f"{DOC_ID} {column_type_ddl(docs, DOC_ID)}, piece int, start long, length long, token_ids binary"
    return map_batches(docs.select(text_or_empty(), DOC_ID), tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing ``sequence_id`` and a contiguous ``offset``.

    Pieces are hash-partitioned into groups of about ``group_size``. Each group is packed with best-fit
    decreasing and improved by swapping pieces. Its least-filled sequences are then repartitioned and
    repacked until they all fit in one group, so wasted capacity does not grow with the number of groups.

    Packing considers only lengths. Duplicate rows are placed independently, and empty input gives empty
    output. Raises ``InvalidInput`` if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    key_col = unique_column_name(pieces, "key")
    keyed_df = pieces.drop("sequence_id", "offset").withColumn(
        key_col, F.monotonically_increasing_id()
    )
    materialized_df = materialize(keyed_df, "pieces")
    piece_count, valid_count = materialized_df.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < piece_count:
        raise InvalidInput(f"every piece needs a length from 1 to {capacity}")

    pending_df = materialized_df.select(
        F.col(key_col).alias("key"), "length", F.col(key_col).alias("sequence_id")
    )
    finalized_dfs = []
    while True:
        num_groups = max(1, math.ceil(piece_count / group_size))
        grouped_df = pending_df.withColumn(
            "group",
            F.pmod(
                F.xxhash64("sequence_id", F.lit(len(finalized_dfs))), F.lit(num_groups)
            ),
        )
        placements_df = map_groups(
            grouped_df,
            "group",
            functools.partial(_pack_group, capacity),
            _PLACEMENT_SCHEMA,
        )
        if num_groups == 1:
            break
        placements_df = materialize(placements_df, "places")
        finalized_dfs.append(placements_df.filter(~F.col("is_open")))
        pending_df = placements_df.filter("is_open").select(
            "key", "length", "sequence_id"
        )
        piece_count = pending_df.count()
    placements_df = functools.reduce(DataFrame.union, finalized_dfs, placements_df)
    return materialized_df.join(
        placements_df.select(F.col("key").alias(key_col), "sequence_id", "offset"),
        key_col,
    ).drop(key_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``length``, ``token_ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", DOC_ID, "token_ids"))
    ).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces")[DOC_ID].alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_group(capacity: int, pieces: pa.Table) -> Columns:
    """Improve a group's current packing, or start from best-fit decreasing if that uses fewer bins."""
    pieces = pieces.sort_by([("length", "ascending"), ("key", "ascending")])
    current_bins = pieces.group_by("sequence_id", use_threads=False).aggregate(
        [("length", "list")]
    )
    best_fit_bins = best_fit_decreasing(pieces["length"].to_pylist(), capacity)
    bins = improve_packing(
        min(current_bins["length_list"].to_pylist(), best_fit_bins, key=len), capacity
    )
    return _assign_placements(sorted(bins, key=sum), pieces["key"].to_numpy(), capacity)


def _assign_placements(
    bins: list[Bin], keys_by_length: np.ndarray, capacity: int
) -> Columns:
    """Assign pieces to ``bins``, which must be sorted least-filled first. A sequence's id is its first piece's key."""
    lengths = np.concatenate(bins)
    piece_counts = np.array(list(map(len, bins)))
    keys = np.empty_like(keys_by_length)
    keys[np.argsort(lengths, kind="stable")] = keys_by_length
    bin_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    bin_starts = np.repeat(bin_offsets[:-1], piece_counts)
    is_open = (np.diff(token_offsets[bin_offsets]) < capacity) & (
        bin_offsets[1:] <= _REPACK_FRACTION * len(keys)
    )
    return (
        keys,
        lengths,
        keys[bin_starts],
        token_offsets[:-1] - token_offsets[bin_starts],
        np.repeat(is_open, piece_counts),
    )
