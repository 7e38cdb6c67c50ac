"""Detect credentials in text using regex patterns and literals assigned to sensitive variable names."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.assignments import Assignment, find_assignments
from pricewright.llm.support.columns import TEXT, unique_column_name, text_or_empty
from pricewright.llm.support.tasks import Columns, with_arrow_columns

# Patterns that indicate a secret in any context, as (regex capturing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LITERAL = "literal"
KINDS = (*SECRET_PATTERNS, LITERAL)

# Confidence that a word, or two adjacent words, marks a name as sensitive. Ambiguous words score below 1.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "accesskey": 1.0,
    "apikey": 1.0,
    "authkey": 1.0,
    "encryptionkey": 1.0,
    "privatekey": 1.0,
    "signingkey": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "pwd": 0.9,
    "token": 0.9,
    "authorization": 0.8,
    "pass": 0.8,
    "auth": 0.7,
}

# A name ending in one of these words holds metadata about a secret, not the secret itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label len length method mode name path pattern "
    "policy prefix prompt regex size timeout ttl type uri url".split()
)

MIN_SCORE = 0.55
REDACTION = "[REDACTED]"

# Placeholder values that are not real secrets.
_PLACEHOLDER_VALUE = re.compile(
    r"change_?me|example|password|placeholder|redacted|required|secret|string|undefined|your[\w -]*|"
    r"[<\[{%$].*[>\]}%)]|\$[a-z_]+",
    re.IGNORECASE,
)
_PLAIN_WORDS = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+\W*")
_HIGH_CONFIDENCE_WORDS = tuple(
    word for word, weight in SENSITIVE_WORDS.items() if weight == 1
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMPILED_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SECRET_PATTERNS.items()
}
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in SECRET_PATTERNS.values()),
        r"://\S*@",
        f"(?i:key|{'|'.join(SENSITIVE_WORDS)})",
    ]
)
_MIN_LITERAL_CHARS = 6


class Secret(NamedTuple):
    """A detected secret, with offsets in code points and an exclusive end.

    ``match_start`` is the start of the full match: the variable name for ``assign``, and ``start`` for other kinds.
    """

    kind: str
    start: int
    end: int
    score: float
    match_start: int


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or replace ``secrets`` with the (kind, start, end, score, match_start) results of ``scan`` on each full text.

    Null or empty text yields an empty array. Rows are scanned independently, so duplicate rows and
    null ids have no effect. Empty input returns an empty DataFrame.
    """
    schema = "secrets array<struct<kind string, start long, end long, score double, match_start long>>"
    return with_arrow_columns(
        docs,
        lambda texts: [[secrets for _, secrets in _scan_texts(texts, min_score)]],
        schema,
        text_or_empty(),
    )


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, redaction: str = REDACTION
) -> DataFrame:
    """Redact secrets in ``text``, merging overlapping spans. Nulls and texts without secrets are unchanged."""

    def redact_batch(texts: pa.Array) -> Columns:
        return [
            [
                _redact_text(text, secrets, redaction) if secrets else None
                for text, secrets in _scan_texts(texts, min_score)
            ]
        ]

    redacted_col = unique_column_name(docs, "changed")
    result = with_arrow_columns(
        docs, redact_batch, f"{redacted_col} string", text_or_empty()
    )
    return result.withColumn(TEXT, F.coalesce(redacted_col, TEXT)).drop(redacted_col)


def scan(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    """Return the secrets in a text, sorted by start offset and then in ``KINDS`` order.

    Each of the ``SECRET_PATTERNS`` yields its leftmost non-overlapping matches, with a score of 1. Literals
    that flow into a sensitive name, directly or through other variables, concatenation, interpolation
    or a lookup default, are also reported unless a pattern match has exactly the same span.
    """
    pattern_matches = [
        Secret(kind, *match.span(1), 1.0, match.start())
        for kind, (pattern, min_length) in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    matched_spans = {(secret.start, secret.end) for secret in pattern_matches}
    scores = _score_literals(text).items()
    literals = [
        Secret(LITERAL, *span, score, span[0])
        for span, score in scores
        if score >= min_score and span not in matched_spans
    ]
    return sorted(
        [*pattern_matches, *literals],
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret),
    )


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable name, in any case style, is to hold a secret.

    Ambiguous words count only at the end: ``github_token`` is sensitive, but ``token_colour`` is not.
    """
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    if any(
        word.endswith(_HIGH_CONFIDENCE_WORDS)
        for word in (*words, *map("".join, itertools.pairwise(words)))
    ):
        return 1.0
    return SENSITIVE_WORDS.get(words[-1], 0.0)


def _score_secret_value(assignment: Assignment) -> float:
    """Score a constant-folded value from 0 to 1 by entropy, penalizing placeholders, variable references and prose."""
    value = assignment.value
    if len(value) < _MIN_LITERAL_CHARS or _PLACEHOLDER_VALUE.fullmatch(value):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    words = value.split()
    is_prose = (len(words) > 2 or not assignment.is_quoted) and all(
        map(_PLAIN_WORDS.fullmatch, words)
    )
    return min(1.0, 0.4 + entropy_bits / 50) * (0.5 if is_prose else 1.0)


def _score_literals(text: str) -> dict[tuple[int, int], float]:
    """Map each literal's span to the highest nonzero score among the assignments it flows into.

    Sources precede the assignments that read them, so one reverse pass propagates all scores.
    """
    scores: dict[tuple[int, int], float] = {}
    propagated_scores: dict[Assignment, float] = {}
    for assignment in reversed(list(find_assignments(text))):
        sensitivity = score_name_sensitivity(assignment.name)
        score = max(
            propagated_scores.get(assignment, 0.0),
            sensitivity and sensitivity * _score_secret_value(assignment),
        )
        for source in assignment.sources:
            propagated_scores[source] = max(propagated_scores.get(source, 0.0), score)
        scores |= {
            span: score for span in assignment.literals if score > scores.get(span, 0.0)
        }
    return scores


def _scan_texts(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[str | None, list[Secret]]]:
    """Yield (text, secrets) for each text. Texts that fail the prefilter are not decoded and yield (None, [])."""
    for text in pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
    ).to_pylist():
        yield text, scan(text, min_score) if text else []


def _redact_text(text: str, secrets: list[Secret], redaction: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += text[cursor : secret.start], redaction
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
