"""Fuzzy keys for 64-bit fingerprints from the binary Golay code, which corrects three errors in 23 bits.

The code is perfect: every 23-bit word decodes to exactly one of 4,096 codewords. Two words at Hamming
distance 2 are each one bit from an intermediate word, whose codeword is therefore within four bits of
both. Using all codewords within four bits of a word (either one or six) as its keys guarantees that
any two such words share a key.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np

from pricewright.errors import InvalidInput
from pricewright.llm.support.arrays import lengths_to_parent_indices, concat_ranges

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# The (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Segment match modes. Each value is the number of differing bits that the mode tolerates.
_EXACT, _FUZZY, _IGNORED = 0, 2, _WORD_BITS

# With two bit errors, at least one of the three segments matches exactly. With three, either no segment
# has more than two errors or one segment has them all.
_DISTANCE_2_LAYOUTS = (
    (_EXACT, _FUZZY, _FUZZY),
    (_FUZZY, _EXACT, _FUZZY),
    (_FUZZY, _FUZZY, _EXACT),
)
_DISTANCE_3_LAYOUTS = (
    (_FUZZY, _FUZZY, _FUZZY),
    (_IGNORED, _EXACT, _EXACT),
    (_EXACT, _IGNORED, _EXACT),
    (_EXACT, _EXACT, _IGNORED),
)
_LAYOUT_BITS = 2


class FuzzyKeys:
    """Generates blocking keys such that any two fingerprints within ``max_distance`` bits share at least one.

    For distances up to 2, a fingerprint has about 85 keys of at least 45 bits, and roughly one in five
    billion unrelated pairs collides. Each key follows one of a few layouts. ``exact_masks`` holds the bits
    that each layout matches exactly, so fingerprints that share a key also agree on those bits.
    """

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance <= 3:
            raise InvalidInput("fingerprints can be linked at 0 to 3 differing bits")
        self._layouts = (
            _DISTANCE_3_LAYOUTS if max_distance == 3 else _DISTANCE_2_LAYOUTS
        )
        self.exact_masks = [_exact_mask(layout) for layout in self._layouts]

    def all_keys(
        self, fingerprints: np.ndarray, exact_bits: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of all keys and their source fingerprints.

        If ``exact_bits`` is given, use only the layouts for which the masked fingerprint equals its entry.
        """
        layout_results = []
        for layout_id, layout in enumerate(self._layouts):
            sources = (
                fingerprints
                if exact_bits is None
                else fingerprints[
                    (fingerprints & self.exact_masks[layout_id]) == exact_bits
                ]
            )
            keys = np.zeros_like(sources)
            for (shift, width), tolerance in zip(_SEGMENTS, layout, strict=True):
                if tolerance == _EXACT:
                    keys = (keys << width) | _extract_bits(sources, shift, width)
                elif tolerance == _FUZZY:
                    rows, indices = nearby_codeword_indices(
                        _extract_bits(sources, shift, width)
                    )
                    keys = (keys[rows] << _INDEX_BITS) | indices
                    sources = sources[rows]
            layout_results.append(((keys << _LAYOUT_BITS) | layout_id, sources))
        keys, sources = np.concatenate(layout_results, axis=1)
        return keys, sources

    def meeting_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return one shared key for each pair within ``max_distance``, independent of argument order."""
        base = np.minimum(left, right)
        errors = left ^ right
        shared_keys = np.zeros_like(base)
        for layout_id, layout in enumerate(self._layouts):
            keys = np.zeros_like(base)
            within_tolerance = np.ones(len(base), bool)
            for (shift, width), tolerance in zip(_SEGMENTS, layout, strict=True):
                segment = _extract_bits(base, shift, width)
                error_bits = _extract_bits(errors, shift, width)
                within_tolerance &= np.bitwise_count(error_bits) <= tolerance
                if tolerance == _EXACT:
                    keys = (keys << width) | segment
                elif tolerance == _FUZZY:
                    keys = (keys << _INDEX_BITS) | nearest_codeword_index(
                        segment ^ (error_bits & -error_bits)
                    )
            shared_keys = np.where(
                within_tolerance, (keys << _LAYOUT_BITS) | layout_id, shared_keys
            )
        return shared_keys


def nearest_codeword_index(words: np.ndarray) -> np.ndarray:
    """Decode each 23-bit word to the 12-bit index of the unique codeword within three bits of it."""
    errors, offsets = _errors_by_syndrome()
    return (words ^ errors[offsets[_syndromes(words)]]) >> _CHECK_BITS


def nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input row and codeword index for all codewords within four bits of each word."""
    errors, offsets = _errors_by_syndrome()
    syndromes = _syndromes(words)
    counts = np.diff(offsets)[syndromes]
    rows = lengths_to_parent_indices(counts)
    return (
        rows,
        (words[rows] ^ errors[concat_ranges(offsets[syndromes], counts)])
        >> _CHECK_BITS,
    )


def bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set, in ascending order of Hamming weight."""
    bit_positions = (
        bits
        for count in range(max_flips + 1)
        for bits in itertools.combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)


def _exact_mask(layout: tuple[int, ...]) -> int:
    """Return the bitmask of a layout's exact segments as a signed long."""
    exact_segments = (
        segment
        for segment, tolerance in zip(_SEGMENTS, layout, strict=True)
        if tolerance == _EXACT
    )
    return int(
        np.uint64(
            sum(((1 << width) - 1) << shift for shift, width in exact_segments)
        ).view(np.int64)
    )


def _extract_bits(values: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (values >> shift) & ((1 << width) - 1)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome, its remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) * (_GENERATOR << shift))
    return words


@functools.cache
def _errors_by_syndrome() -> tuple[np.ndarray, np.ndarray]:
    """Return error patterns of up to four bits, sorted by syndrome then Hamming weight, and each syndrome's offset."""
    errors = bit_flip_masks(_WORD_BITS, 4)
    errors = errors[np.argsort(_syndromes(errors), kind="stable")]
    return errors, np.searchsorted(
        _syndromes(errors), np.arange((1 << _CHECK_BITS) + 1)
    )
