"""Vectorized word splitting and hashing for batches of texts, backed by flat arrays."""

from __future__ import annotations

import itertools
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricewright.llm.support.arrays import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_string_array,
)

_SPACE = ord(" ")

# Byte translation tables that define word boundaries: bytes mapped to a space are the only delimiters.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` stores each word followed by one space, so consecutive words form a contiguous slice. Word ``i``
    starts at ``offsets[i]``, and text ``t`` has ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
    ) -> None:
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self._source, self._source_offsets = get_string_buffers(padded)
        normalized = np.frombuffer(
            self._source.tobytes().translate(translation_table), np.uint8
        )
        keep_mask = normalized != _SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        keep_mask[self._ends] = True
        self.data = normalized[keep_mask]
        self.offsets = lengths_to_offsets(self._ends - self._starts + 1)
        self.firsts = np.searchsorted(self._starts, self._source_offsets)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The position of each word within its text."""
        return concat_ranges(0, self.counts)

    def has_room(self, window_size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``window_size`` words within their text."""
        return self.positions + window_size <= np.repeat(self.counts, self.counts)

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding: the distinct words, each with its trailing space, and each word's index into them."""
        encoded = to_binary_array(self.data, self.offsets).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab, vocab_indices = self.vocabulary
        hashes = map(
            xxhash.xxh3_64_intdigest,
            vocab.to_numpy(zero_copy_only=False),
            itertools.repeat(seed),
        )
        return np.fromiter(hashes, np.uint64)[vocab_indices]

    def as_positions(self, mask: np.ndarray) -> pa.Array:
        """Convert a word mask to a list of selected word positions per text."""
        word_indices = np.flatnonzero(mask)
        return to_list_array(
            self.positions[word_indices].astype(np.int32),
            np.searchsorted(word_indices, self.firsts),
        )

    def as_mask(self, positions: pa.Array) -> np.ndarray:
        """Convert ``as_positions`` output back to a mask, ignoring null lists and positions past the end of a text."""
        text_indices = lengths_to_parent_indices(
            pc.list_value_length(positions).fill_null(0).to_numpy()
        )
        flat_positions = positions.flatten().to_numpy()
        mask = np.zeros(len(self), bool)
        mask[
            (self.firsts[text_indices] + flat_positions)[
                flat_positions < self.counts[text_indices]
            ]
        ] = True
        return mask

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the original texts with each span of masked words removed, from its first character to its last."""
        continues_span = mask & np.roll(mask, 1) & (self.positions > 0)
        starts = self._starts[mask & ~continues_span]
        ends = self._ends[mask & ~np.roll(continues_span, -1)]
        padding_indices = self._source_offsets[1:] - 1
        drop_indices = np.sort(
            np.concatenate((concat_ranges(starts, ends - starts), padding_indices))
        )
        offsets = self._source_offsets - np.searchsorted(
            drop_indices, self._source_offsets
        )
        return to_string_array(np.delete(self._source, drop_indices), offsets)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive pair hashes."""
    mixed = left * _GOLDEN + right
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size += step
    return hashes
