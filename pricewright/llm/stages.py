"""Pipeline stages from raw documents to training sequences. Each takes a session, documents and the corpus folder.

All stages but the last preserve the input columns, whatever their names, and return no rows for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import queries
from pricewright.llm.decontamination import drop_contaminated
from pricewright.llm.pseudonyms import pseudonymize
from pricewright.llm.simhash import drop_near_duplicates
from pricewright.llm.support.columns import TEXT, wrap_documents, unwrap_documents
from pricewright.llm.toxicity import drop_toxic
from pricewright.support.folders import Scratch, materialize

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the corpus labels.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        queries.train_corpus_toxicity_model(spark, folder),
        queries.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that share a word n-gram with the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        queries.read_corpus_table(spark, folder, "benchmark"),
        queries.BENCHMARK_WINDOW,
    )


def replace_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pseudonymize all texts, preserving nulls. If ``n_chars`` is present, recompute it for changed texts."""
    pseudonymized = pseudonymize(wrap_documents(docs), queries.get_pseudonym_key(spark))
    if "n_chars" in docs.columns:
        updated_n_chars = F.when(F.size("pseudonyms") > 0, F.length(TEXT)).cast(
            docs.schema["n_chars"].dataType
        )
        document = F.col("document").withField(
            "n_chars", F.coalesce(updated_n_chars, "document.n_chars")
        )
        pseudonymized = pseudonymized.withColumn("document", document)
    return unwrap_documents(pseudonymized, F.col(TEXT))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences. Null or empty text yields a one-token piece."""
    return queries.build_packing_plan(docs)


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the corpus documents, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, folder, "documents")
    *upstream_stages, (name, final_stage) = stages
    with Scratch(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, folder))
        return materialize(final_stage(spark, docs, folder), name)
