"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too many words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.support.arrays import (
    get_string_buffers,
    ranges_to_mask,
    to_list_array,
)
from pricewright.llm.support.columns import (
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from pricewright.llm.support.tasks import Columns, with_arrow_columns
from pricewright.llm.support.words import WordBatch

# Line removal rules, in evaluation order.
RULES = ("navigation", "boilerplate", "punctuation")

# Lines that consist of one of these link labels are navigation.
LINK_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
)

# Short lines that contain one of these phrases are boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_WORD = r"[^\x20\x09-\x0D]+"
_MENU_SEPARATOR = r"[|•·›]| [>/] "
_SYMBOL_RUN = r"[!?#*$%&<>=~^]{2,}"
_SENTENCE_END = r"(?s)^.*[.!?:;…。！？؟।][\x22'”’»)\]\s]*+$"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WIDTH = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    max_words_per_menu_item: int = 4
    max_boilerplate_words: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_symbol_runs_per_word: float = 0.25
    min_words_without_sentence_end: int = 20
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's cleaned text and quality flags, along with the columns of ``with_text_stats``.

    A line is removed as
    - navigation, if it is a link label or a delimited list of short items;
    - boilerplate, if it duplicates an earlier line of its document or is short and has a boilerplate phrase;
    - punctuation, if it has too many symbol runs or is short and lacks terminal punctuation.

    Adds ``clean_text``, ``n_<rule>_lines``, ``lost_share`` (fraction of words removed), ``base_failed``
    (too short or too repetitive before cleaning) and ``kept`` (not ``base_failed``, and ``lost_share``
    within the limit). Blank lines are preserved. A null or empty text has a ``lost_share`` of zero and
    fails the minimum word count. Rows are processed independently, so duplicate rows and null ids are
    allowed. Empty input gives empty output. Existing columns with the same names are replaced.
    """
    lines_col = unique_column_name(docs, "lines")
    lines_with_text = F.zip_with(
        lines_col,
        F.split(text_or_empty(), "\n"),
        lambda line, text: line.withField("text", text),
    )
    classified_lines = F.transform(
        lines_with_text,
        lambda line: line.withField("rule", _first_failed_rule(line, rules)),
    )
    return with_struct_fields(
        _with_text_and_line_stats(docs, lines_col).withColumn(
            lines_col, classified_lines
        ),
        _evaluate_rules(F.col(lines_col), rules),
    ).drop(lines_col)


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add statistics for each full text, splitting words on ASCII whitespace. All are zero for a null text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    a trigram that occurs more than once in the text).
    """
    lines_col = unique_column_name(docs, "lines")
    return _with_text_and_line_stats(docs, lines_col).drop(lines_col)


def _with_text_and_line_stats(docs: DataFrame, lines_col: str) -> DataFrame:
    stats_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return with_arrow_columns(
        docs,
        _compute_text_stats,
        f"{stats_schema}, {lines_col} array<struct<words int, is_repeat boolean>>",
        text_or_empty(),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes them all."""
    text, n_words = line["text"], line["words"]
    is_link_label = (n_words <= rules.max_words_per_menu_item) & F.lower(
        F.btrim(text, F.lit(" \t\r"))
    ).isin(*LINK_LABELS)
    min_separators = F.greatest(
        F.lit(2), (n_words + 1) / (rules.max_words_per_menu_item + 1) - 1
    )
    is_menu = _count(text, _MENU_SEPARATOR) >= min_separators

    phrase_pattern = (
        "|".join(rf"\Q{phrase}\E" for phrase in rules.boilerplate_phrases) or "(?!)"
    )
    is_boilerplate = (n_words <= rules.max_boilerplate_words) & text.rlike(
        f"(?iu){phrase_pattern}"
    )

    is_fragment = (n_words < rules.min_words_without_sentence_end) & ~text.rlike(
        _SENTENCE_END
    )
    has_excess_symbols = _count(text, _SYMBOL_RUN) > F.greatest(
        F.lit(1), n_words * rules.max_symbol_runs_per_word
    )
    return (
        F.when(n_words == 0, None)
        .when(is_link_label | is_menu, "navigation")
        .when(line["is_repeat"] | is_boilerplate, "boilerplate")
        .when(is_fragment | has_excess_symbols, "punctuation")
    )


def _evaluate_rules(lines: Column, rules: QualityRules) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return (
            F.size(F.filter(lines["rule"], lambda failed_rule: failed_rule == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    n_words = F.col("n_words")
    passing_lines = F.filter(lines, lambda line: line["rule"].isNull())
    n_retained_words = F.aggregate(
        passing_lines["words"], F.lit(0), lambda acc, count: acc + count
    )
    lost_share = (n_words - n_retained_words) / F.greatest(n_words, F.lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return F.struct(
        F.array_join(passing_lines["text"], "\n").alias("clean_text"),
        *map(count_failed_lines, RULES),
        lost_share.alias("lost_share"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
    )


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _compute_text_stats(texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    data, offsets = get_string_buffers(texts)
    continuation_bytes = _count_flags_per_text((data & 0xC0) == 0x80, offsets)
    word_chars = (
        np.diff(words.offsets[words.firsts]) - words.counts - continuation_bytes
    )

    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    is_repeat = _flag_repeated_lines(lines)
    line_stats = pa.StructArray.from_arrays(
        [WordBatch(lines.flatten()).counts, is_repeat], ["words", "is_repeat"]
    )
    return (
        words.counts,
        word_chars,
        _count_flags_per_text(_SYMBOLS[data], offsets),
        _count_flags_per_text(is_repeat, line_offsets),
        _count_flags_per_text(_flag_repeated_words(words), words.firsts),
        to_list_array(line_stats, line_offsets),
    )


def _flag_repeated_lines(lines: pa.ListArray) -> np.ndarray:
    flat_lines = lines.flatten()
    line_ids = _factorize_pairs(
        pc.list_parent_indices(lines).to_numpy(),
        flat_lines.dictionary_encode().indices.to_numpy(),
    )
    is_repeat = pc.match_substring_regex(flat_lines, _WORD).to_numpy(
        zero_copy_only=False
    )
    is_repeat[np.unique(line_ids, return_index=True)[1]] = False
    return is_repeat


def _flag_repeated_words(words: WordBatch) -> np.ndarray:
    """Flag words in n-grams that repeat within a text, extending n-grams word by word and pruning unique ones."""
    _, word_ids = words.vocabulary
    starts = np.flatnonzero(words.has_room(_REPEAT_WIDTH))
    ngram_ids = words.text_of[starts]
    for offset in range(_REPEAT_WIDTH):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
        is_repeat = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeat]
        ngram_ids = ngram_ids[is_repeat]
    return ranges_to_mask(starts, starts + _REPEAT_WIDTH, len(words))


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` pair as a dense integer id."""
    return (
        pa.array((left.astype(np.int64) << 32) | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_flags_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
