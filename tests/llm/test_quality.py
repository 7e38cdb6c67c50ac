"""Tests for line-level quality rules and basic text statistics. All texts are synthetic."""

import re
from collections import Counter

from pricewright.llm.quality import RULES, clean_lines
from pricewright.llm.queries import read_corpus_table, line_quality
from tests.helpers import to_tuples


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_filter_agrees_with_sample_labels(spark, sample_tables):
    labeled_df = line_quality(spark, sample_tables).join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id"
    )
    base_passed_df = labeled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    retention_rates = dict(to_tuples(base_passed_df.groupBy("quality").avg("kept")))
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
