"""Tests for benchmark overlap detection, checked against a naive word n-gram search."""

import hashlib
import re

import numpy as np
import pyarrow as pa

from pricewright.llm.decontamination import WindowIndex
from pricewright.llm.queries import benchmark_overlap, read_corpus_table
from pricewright.llm.support.words import WordBatch
from pricewright.support.frames import create_small_dataframe


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_benchmark_df(spark, *texts):
    return create_small_dataframe(spark, enumerate(texts), "item_id long, text string")


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    index = WindowIndex(
        pa.array(["x", "y", "z"]), pa.array(["a b c", "d e f", "a b"]), 2
    )
    _, hit_words, item_ids = index.scan(pa.array(["b a d f", "q A, b"]))
    assert (hit_words.to_pylist(), item_ids.to_pylist()) == (
        [[], [1, 2]],
        [[], ["x", "z"]],
    )
