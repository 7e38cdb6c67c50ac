"""Tests for substring deduplication, checked against a brute-force count of all word windows."""

import hashlib
import itertools
import random
from collections import Counter

import pytest

from pricewright.llm.queries import repeated_passages
from pricewright.llm.substrings import DIFFERENCE_COVERS


def reference_retained_words(texts, width):
    docs = [text.encode().split() for text in texts]
    windows = [
        [
            b" ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        for words in docs
    ]
    counts = Counter(itertools.chain(*windows))
    for words, doc_windows in zip(docs, windows, strict=True):
        removed = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        yield [word for index, word in enumerate(words) if index not in removed]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
