"""Tests for shared array utilities and connected components, checked against pure Python implementations."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm.support.arrays import chunks
from pricewright.llm.support.tasks import CHUNK_BYTES, rows_to_columns
from pricewright.llm.support.words import (
    LOWER_ALPHANUMERIC_TABLE,
    WordBatch,
    window_hashes,
)

TEXTS = st.lists(st.text("aB1é語 \t\n.-\x00", max_size=12), max_size=6)


def to_word_lists(batch):
    vocabulary, word_ids = batch.vocabulary
    words = [vocabulary[word_id].as_py()[:-1] for word_id in word_ids]
    return [words[start:end] for start, end in itertools.pairwise(batch.firsts)]


@settings(deadline=None)
@given(TEXTS)
def test_word_batch_matches_python_split(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert to_word_lists(WordBatch(sliced)) == [text.encode().split() for text in texts]
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert to_word_lists(WordBatch(sliced, LOWER_ALPHANUMERIC_TABLE)) == expected


@settings(deadline=None)
@given(TEXTS)
def test_removing_word_spans_preserves_surrounding_whitespace(texts):
    batch = WordBatch(pa.array(texts, pa.string()))
    mask = np.array(
        [b"a" in word for doc_words in to_word_lists(batch) for word in doc_words], bool
    )
    assert batch.without(mask).to_pylist() == [
        re.sub(r"\S*a\S*(\s+\S*a\S*)*", "", text) for text in texts
    ]
    assert batch.as_mask(batch.as_positions(mask)).tolist() == mask.tolist()


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(letters, width):
    hashes = window_hashes(
        WordBatch(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = [
        tuple(letters[start : start + width])
        for start in range(len(letters) - width + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_chunks_respect_size_limit_except_for_oversized_items():
    assert list(chunks(np.array([4, 6, 0, 25, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_rows_to_columns_emits_large_rows_in_small_batches():
    rows = [(row_id, bytes(CHUNK_BYTES // 2)) for row_id in range(5)]
    assert [row_ids for row_ids, _ in rows_to_columns(rows)] == [(0, 1), (2, 3), (4,)]
