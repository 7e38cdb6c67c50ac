"""Tests for tokenization, bin-packing local search and sequence packing."""

import itertools
import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricewright import InvalidInput
from pricewright.llm.bins import best_fit_decreasing, improve_packing
from pricewright.llm.packing import pack_pieces
from pricewright.llm.queries import packed_sequences
from pricewright.llm.tokens import Encoder
from pricewright.support.frames import create_small_dataframe
from tests.helpers import to_tuples

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)


def reference_token_ids(texts, path=WORD_BPE):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(str(path)).encode_batch(
            list(texts), add_special_tokens=False
        )
    ]


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        to_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    return len(sequences)


@pytest.mark.parametrize(
    ("file", "goes_by_word"),
    [(WORD_BPE, True), (BYTE_BPE, False)],
    ids=["words", "bytes"],
)
def test_word_cache_is_enabled_only_when_it_preserves_token_ids(file, goes_by_word):
    rng = random.Random(4)
    fragments = [
        *"aJΣİ's1.<\u030c\u00a0\u2028\x1c\x85\t\n\v\f\r   ",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(2000)]
    encoder = Encoder(file.read_text(), cache_bytes=2000)
    encoded = [encoder.encode(pa.array(batch)) for batch in itertools.batched(texts, 7)]
    assert encoder.goes_by_word == goes_by_word
    assert [
        ids[a:b].tolist()
        for ids, offsets in encoded
        for a, b in itertools.pairwise(offsets)
    ] == reference_token_ids(texts, file)


@pytest.mark.parametrize(
    ("bins", "count"),
    [([[6], [4]], 1), ([[5, 4], [4, 3, 2], [2]], 2), ([[5, 2, 2], [5, 3], [3]], 2)],
    ids=["move", "one for one", "two for one"],
)
def test_moves_and_swaps_reduce_bin_count(bins, count):
    assert len(improve_packing(bins, 10)) == count


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_local_search_preserves_items_and_never_decreases_sum_of_squared_loads(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(itertools.chain(*bins)) == sorted(sizes) and all(
        0 < sum(items) <= 30 for items in bins
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_local_search_outperforms_best_fit_on_hard_to_pack_sizes():
    sizes = np.random.default_rng(1).integers(800, 2000, 3000).tolist()
    initial_bins = best_fit_decreasing(sizes, 4096)
    assert len(improve_packing(initial_bins, 4096)) < 0.975 * len(initial_bins)


def test_grouped_packing_is_within_one_sequence_of_lower_bound(spark):
    lengths = np.random.default_rng(2).integers(1, 60, 3000).tolist()
    packed_df = pack_pieces(
        create_small_dataframe(spark, zip(lengths), "length int"),
        capacity=100,
        group_size=100,
    )
    assert sorted(
        length for (length,) in to_tuples(packed_df.select("length"))
    ) == sorted(lengths)
    assert count_sequences(packed_df, 100) <= math.ceil(sum(lengths) / 100) + 1


@pytest.mark.parametrize("length", [0, 11, None])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(InvalidInput, match="from 1 to 10"):
        pack_pieces(
            create_small_dataframe(spark, [(length,)], "length long"), capacity=10
        )
