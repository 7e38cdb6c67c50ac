"""Query plan tests: scan, shuffle and Python UDF counts, and plans chosen only for large inputs."""

import re

import pytest

from pricewright.llm import queries, stages
from pricewright.session import session_settings
from tests.helpers import get_query_plan

pytestmark = pytest.mark.filterwarnings("ignore:.*public key")

ROW_WISE_QUERIES = [
    queries.line_quality,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.pseudonymized_texts,
    queries.secret_spans,
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def count(df, node_pattern):
    return len(re.findall(rf"\b{node_pattern}\b", get_query_plan(df, "simple")))


@pytest.mark.parametrize("query", ROW_WISE_QUERIES, ids=lambda query: query.__name__)
def test_row_wise_query_prunes_columns_and_avoids_shuffle(spark, sample_tables, query):
    report_df = query(spark, sample_tables)
    assert (count(report_df, "Exchange"), count(report_df, "ArrowEvalPython")) == (0, 1)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_query_plan(report_df)


@pytest.mark.parametrize(
    "stage",
    [stages.remove_toxic, stages.remove_contaminated],
    ids=lambda stage: stage.__name__,
)
def test_filter_stage_evaluates_udf_once(spark, sample_tables, stage):
    filtered_df = stage(
        spark,
        queries.read_corpus_table(spark, sample_tables, "documents"),
        sample_tables,
    )
    assert (count(filtered_df, "Exchange"), count(filtered_df, "ArrowEvalPython")) == (
        0,
        1,
    )


def test_near_duplicate_removal_shuffles_texts_and_keys_once_each(spark, sample_tables):
    docs = queries.read_corpus_table(spark, sample_tables, "documents")
    assert (
        count(stages.remove_near_duplicates(spark, docs, sample_tables), "Exchange")
        == 2
    )


def test_passage_extension_and_removal_reuse_text_shuffle(spark, sample_tables):
    assert (
        count(
            queries.repeated_passages(spark, sample_tables),
            r"FileScan parquet \[doc_id",
        )
        == 1
    )
