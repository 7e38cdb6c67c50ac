"""Replace personal identifiers with keyed, format-preserving pseudonyms. Equal values get the same pseudonym."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.feistel import KeyedPermutation
from pricewright.llm.identifiers import FORMATS, KINDS, PREFILTER_PATTERN
from pricewright.llm.support.columns import TEXT, unique_column_name, text_or_empty
from pricewright.llm.support.tasks import Columns, with_arrow_columns


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Pseudonymize all valid identifiers in ``text``, and add or replace ``pseudonyms``, which lists their kinds.

    Supported kinds are email addresses, IBANs, phone numbers, card numbers, US social security numbers,
    IPv4 and public IPv6 addresses, and dates from 1900 to 2099. A pseudonym always differs from the
    original, but keeps its separators and passes the same validation. It depends only on the key and the
    value, so no lookup table is built. Numbers that fail their checksum or range check are left unchanged.

    Texts without identifiers, including null and empty ones, are unchanged. Rows are processed
    independently, so duplicate rows and null ids are allowed. Empty input gives empty output.
    """
    return _rewrite_documents(docs, IdentifierRewriter(key, kinds, 1))


def restore(docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS) -> DataFrame:
    """Reverse ``pseudonymize`` with the same key. Restored dates and IPv6 addresses may be formatted differently."""
    return _rewrite_documents(docs, IdentifierRewriter(key, kinds, -1))


class IdentifierRewriter:
    """Shifts each identifier in a line by ``step`` positions in a keyed permutation of its format's values."""

    def __init__(self, key: bytes, kinds: Collection[str], step: int) -> None:
        if not key:
            raise InvalidInput("pseudonyms need a key")
        if unknown := set(kinds) - set(KINDS):
            raise InvalidInput(
                f"unknown kinds of identifier: {', '.join(sorted(unknown))}"
            )
        self._key, self._step = key, step
        self._formats = [fmt for fmt in FORMATS if fmt.kind in kinds]

    def rewrite(self, line: str) -> tuple[str, list[str]]:
        """Return the rewritten line and the kind of each replaced identifier."""
        parts, kinds, prev_end = [], [], 0
        for start, end, kind, replacement in sorted(self._replacements(line)):
            parts += line[prev_end:start], replacement
            kinds.append(kind)
            prev_end = end
        return "".join([*parts, line[prev_end:]]), kinds

    def _replacements(self, line: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield ``(start, end, kind, replacement)`` for each valid identifier.

        Each format searches only the spans that earlier formats did not replace. After an invalid match,
        the search resumes one character past its start, so overlapping valid matches are still found.
        """
        spans = [(0, len(line))]
        for fmt in self._formats:
            unmatched_spans = []
            for start, end in spans:
                position = start
                while match := fmt.pattern.search(line, position, end):
                    position = match.start() + 1
                    if (replacement := fmt.replace(match, self._permute)) is not None:
                        yield *match.span(), fmt.kind, replacement
                        unmatched_spans.append((start, match.start()))
                        start = position = match.end()
                unmatched_spans.append((start, end))
            spans = unmatched_spans

    def _permute(
        self, tweak: str, alphabets: Sequence[Sequence], symbols: Sequence
    ) -> list:
        """Encode the symbols as a mixed-radix integer, permute it, and decode the result back to symbols."""
        number = 0
        for alphabet, symbol in zip(alphabets, symbols, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = KeyedPermutation(
            self._key, tweak, math.prod(map(len, alphabets))
        ).neighbour(number, self._step)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _rewrite_documents(docs: DataFrame, rewriter: IdentifierRewriter) -> DataFrame:
    def rewrite_texts(texts: pa.Array) -> Columns:
        lines = pc.split_pattern(texts, "\n")
        flat_lines = lines.flatten()
        is_candidate = pc.match_substring_regex(flat_lines, PREFILTER_PATTERN)
        doc_indices = pc.list_parent_indices(lines).filter(is_candidate).to_pylist()
        rewritten = []
        kinds = [[] for _ in range(len(texts))]
        for doc_index, line in zip(
            doc_indices, flat_lines.filter(is_candidate).to_pylist(), strict=True
        ):
            new_line, line_kinds = rewriter.rewrite(line)
            rewritten.append(new_line)
            kinds[doc_index] += line_kinds
        flat_lines = pc.replace_with_mask(
            flat_lines, is_candidate, pa.array(rewritten, flat_lines.type)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(lines.offsets, flat_lines),
            pa.scalar("\n", flat_lines.type),
        )
        return pc.if_else(list(map(bool, kinds)), joined, None), kinds

    rewritten_col = unique_column_name(docs, "changed")
    result_df = with_arrow_columns(
        docs,
        rewrite_texts,
        f"{rewritten_col} string, pseudonyms array<string>",
        text_or_empty(),
    )
    return result_df.withColumn(TEXT, F.coalesce(rewritten_col, TEXT)).drop(
        rewritten_col
    )
