"""Edge-case tests for all operators and stages: empty tables, all-null columns and column name collisions."""

import pytest
from pyspark.sql import functions as F

from pricewright.llm import stages
from pricewright.llm.decontamination import cut_contaminated_spans, find_contamination
from pricewright.llm.pseudonyms import pseudonymize
from pricewright.llm.quality import clean_lines
from pricewright.llm.queries import read_corpus_table
from pricewright.llm.secret_scan import find_secrets, redact_secrets
from pricewright.llm.simhash import near_duplicate_groups
from pricewright.llm.substrings import remove_repeated_passages
from pricewright.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import to_tuples

pytestmark = pytest.mark.filterwarnings("ignore:.*public key")

# Output and temporary column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "Result key rank document address anchors lone lines repeats changed earlier rest score n_words kept contaminated "
    "hit_words secrets pseudonyms fingerprint component_id copies toxic shard length offset sequence_id a.b`c"
).split()


def wrap_with_table(operator, table_name):
    return lambda spark, docs, data_dir: operator(
        docs, read_corpus_table(spark, data_dir, table_name)
    )


def wrap_docs_only(operator):
    return lambda spark, docs, data_dir: operator(docs)


def train_and_score(docs, labels):
    return score_toxicity(docs, train_toxicity_model(docs, labels))


COLUMN_PRESERVING_OPERATORS = {
    "remove_toxic": stages.remove_toxic,
    "remove_near_duplicates": stages.remove_near_duplicates,
    "remove_contaminated": stages.remove_contaminated,
    "replace_identifiers": stages.replace_identifiers,
    "cut_contaminated_spans": wrap_with_table(cut_contaminated_spans, "benchmark"),
    "redact_secrets": wrap_docs_only(redact_secrets),
}
RESULT_OPERATORS = {
    "clean_lines": wrap_docs_only(clean_lines),
    "find_contamination": wrap_with_table(find_contamination, "benchmark"),
    "score_toxicity": wrap_with_table(train_and_score, "labels"),
    "near_duplicate_groups": wrap_docs_only(near_duplicate_groups),
    "remove_repeated_passages": wrap_docs_only(remove_repeated_passages),
    "pseudonymize": wrap_docs_only(lambda docs: pseudonymize(docs, b"made-up key")),
    "find_secrets": wrap_docs_only(find_secrets),
    "pack": stages.pack,
}
OPERATORS = COLUMN_PRESERVING_OPERATORS | RESULT_OPERATORS


def add_conflicting_columns(docs):
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    docs = spark.range(1).selectExpr("id doc_id", "string(X'61FF2062') text")
    assert to_tuples(
        find_secrets(clean_lines(docs)).select("n_words", "word_chars", "secrets")
    ) == [(2, 3, [])]
