"""Predefined reports that run the text operators on a folder of Parquet corpus tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Most reports return counts and digests instead of the operator's
output text, so two runs can be compared without storing the text.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm import identifiers, quality, secret_scan
from pricewright.llm.decontamination import find_contamination
from pricewright.llm.packing import tokenize_and_split, pack_pieces
from pricewright.llm.pseudonyms import pseudonymize
from pricewright.llm.simhash import FINGERPRINT, near_duplicate_groups
from pricewright.llm.substrings import remove_repeated_passages
from pricewright.llm.support.columns import DOC_ID, TEXT
from pricewright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from pricewright.llm.warc.writing import write_archive
from pricewright.sources.tables import read_parquet
from pricewright.support.folders import new_work_folder

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
BENCHMARK_WINDOW = 10
PASSAGE_WINDOW = 35
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.pricewright.pseudonyms.secret"
_DEMO_KEY = "public key for trials"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/{name}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic counts, lines removed per rule, and whether enough text remains to keep it."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    removed_line_cols = (f"n_{rule}_lines" for rule in quality.RULES)
    cleaned = quality.clean_lines(_read_documents(spark, folder))
    return cleaned.select(
        DOC_ID, *count_cols, "base_failed", "kept", *removed_line_cols, "lost_share"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document fall in a benchmark n-gram, and which benchmark items match."""
    contamination = find_contamination(
        _read_documents(spark, folder),
        read_corpus_table(spark, folder, "benchmark"),
        BENCHMARK_WINDOW,
    )
    return contamination.select(
        DOC_ID,
        "n_words",
        _count(F.col("hit_words")).alias("n_hit"),
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, predicted label, and whether it is in the held-out third."""
    scored = score_toxicity(
        _read_documents(spark, folder), train_corpus_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        DOC_ID, _is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look them up by URL in the archive index, and report the records read back."""
    pages = read_corpus_table(spark, folder, "pages")
    archive = write_archive(
        pages, new_work_folder(spark, "archive"), min_revisit_bytes=0
    )
    fetched = archive.read(archive.captures_of_urls(pages))
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    return fetched.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(FINGERPRINT, F.lpad(F.lower(F.hex(FINGERPRINT)), 16, "0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's removed word count and a digest of its remaining words, joined by spaces."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, folder), PASSAGE_WINDOW
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated.select(
        DOC_ID,
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Report each piece's position in its source document and in its training sequence."""
    return build_packing_plan(_read_documents(spark, folder))


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's pseudonymized text and the number of personal identifiers replaced, by kind."""
    pseudonyms = F.col("pseudonyms")
    count_cols = (_count_kind(pseudonyms, kind) for kind in identifiers.KINDS)
    pseudonymized = pseudonymize(
        _read_documents(spark, folder), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        DOC_ID, TEXT, _count(pseudonyms).alias("n_pseudonyms"), *count_cols
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret counts, a digest of its pattern matches, and all spans as ``kind:start:end``.

    A pattern's span covers the full match, so an assignment's span includes the variable name.
    """
    secrets = F.col("secrets")
    pattern_matches = F.filter(
        secrets, lambda secret: secret["kind"] != secret_scan.LITERAL
    )
    return secret_scan.find_secrets(_read_documents(spark, folder)).select(
        DOC_ID,
        *(_count_kind(secrets["kind"], kind) for kind in secret_scan.SECRET_PATTERNS),
        F.sha2(_format_secret_matches(pattern_matches), 256).alias("base_sha256"),
        _format_secret_matches(secrets).alias("spans"),
        _count_kind(secrets["kind"], secret_scan.LITERAL),
    )


def train_corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the third held out for evaluation."""
    labels = read_corpus_table(spark, folder, "labels").filter(~_is_held_out())
    return train_toxicity_model(_read_documents(spark, folder), labels)


def build_packing_plan(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing token ids with a CRC-32. The folder defaults to TOKENIZER_DIR."""
    if not (tokenizer_folder := tokenizer_folder or os.environ.get("TOKENIZER_DIR")):
        raise InvalidInput(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    pieces = tokenize_and_split(
        docs,
        os.path.join(tokenizer_folder, TOKENIZER_FILE),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and use a public key that lets anyone reverse pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so pseudonyms use a public key",
            stacklevel=2,
        )
    return (key or _DEMO_KEY).encode()


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select(DOC_ID, TEXT)


def _is_held_out() -> Column:
    return (F.crc32(F.col(DOC_ID).cast("string")) % 3).eqNullSafe(1)


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def _count_kind(kinds: Column, kind: str) -> Column:
    return _count(F.filter(kinds, lambda x: x == kind)).alias(f"n_{kind}")


def _format_secret_matches(secrets: Column) -> Column:
    """Format full matches as comma-separated ``kind:start:end`` spans, sorted by start and then by kind."""

    def to_sortable_struct(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        rank = F.array_position(F.lit(list(secret_scan.KINDS)), kind)
        return F.struct(
            start, rank, end, F.concat_ws(":", kind, start, end).alias("span")
        )

    return F.array_join(
        F.sort_array(F.transform(secrets, to_sortable_struct))["span"], ","
    )
