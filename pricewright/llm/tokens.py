"""Batch tokenization with a pretrained ``tokenizers`` vocabulary."""

from __future__ import annotations

import functools
import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricewright.llm.support.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
)
from pricewright.llm.support.words import WordBatch

TOKEN_TYPE = np.dtype("<u4")

# Enough to cache about a million words per Python worker.
CACHE_BYTES = 48 * 1024 * 1024

_WORD_BATCH_SIZE = 5_000

# Pre-tokenizers that drop whitespace and never merge text across it, and a Split pattern with the same property.
_WORD_SPLITTERS = ("Whitespace", "WhitespaceSplit")
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that preserve whitespace word boundaries, plus the Replace step that collapses whitespace to one space.
_WORD_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class Encoder:
    """Produces the same token IDs as running the tokenizer on full texts, without adding special tokens.

    If the tokenizer handles whitespace-delimited words independently, each word is encoded once and
    cached, which is several times faster.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.goes_by_word = _tokenizes_words_independently(json.loads(definition))
        self._cache_bytes = cache_bytes
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        if not self.goes_by_word:
            ids_per_text = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                itertools.chain(*ids_per_text), TOKEN_TYPE
            ), lengths_to_offsets(np.array(list(map(len, ids_per_text))))

        words = WordBatch(texts)
        vocab, vocab_indices = words.vocabulary
        data, offsets = get_string_buffers(
            self._encode_words(vocab).take(vocab_indices)
        )
        return data.view(TOKEN_TYPE), offsets[words.firsts] // TOKEN_TYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return packed token IDs for distinct words. The cache is an Arrow table, as a dict would use 4x the memory."""
        match_indices = pc.index_in(self._known["word"], value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = pa.table(
            {
                "word": words.take(miss_indices),
                "ids": self._tokenize(words.take(miss_indices)),
            }
        )
        ids = pa.chunked_array(
            [
                *self._known["ids"].filter(match_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ],
            words.type,
        )

        if self._known.nbytes + new_entries.nbytes > self._cache_bytes:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = self._known.slice(0, len(self._known) * 2 // 3)
        elif len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries.combine_chunks()])
        return ids.combine_chunks().take(
            np.argsort(np.concatenate((hit_indices, miss_indices)))
        )

    def _tokenize(self, words: pa.Array) -> pa.ChunkedArray:
        chunks = []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch_words = (
                get_string_buffers(words.slice(start, _WORD_BATCH_SIZE))[0]
                .tobytes()
                .decode()
                .split(" ")[:-1]
            )
            encoding = self._tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            byte_offsets = TOKEN_TYPE.itemsize * np.searchsorted(
                encoding.word_ids, np.arange(len(batch_words) + 1)
            )
            chunks.append(
                to_binary_array(np.array(encoding.ids, TOKEN_TYPE), byte_offsets)
            )
        return pa.chunked_array(chunks, words.type)


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _tokenizes_words_independently(definition: dict) -> bool:
    """Return True if no tokenizer step operates across whitespace. Unrecognized steps are assumed to do so."""
    normalizers = _get_stage_steps(definition.get("normalizer"), "normalizers")
    splitter, *remaining_steps = _get_stage_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    word_split_config = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (splitter.get("type") in _WORD_SPLITTERS or splitter == word_split_config)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step["type"] in _WORD_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
        and not definition["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
