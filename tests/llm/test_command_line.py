"""CLI tests, with each command reading the previous command's output. All texts, keys and PII are synthetic."""

import os

from pricewright.llm.__main__ import main
from pricewright.llm.queries import PSEUDONYM_KEY_SETTING
from pricewright.sources.tables import read_table
from pricewright.support.frames import create_small_dataframe
from tests.helpers import to_tuples


def test_fetch_returns_archived_page_by_url(spark, tmp_path):
    rows = [
        (1, "https://example.com/a", "<p>a</p>"),
        (2, "https://example.com/b", "<p>a</p>"),
    ]
    create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).write.parquet(f"{tmp_path}/pages")
    create_small_dataframe(spark, [("example.com/a",)], "url string").write.parquet(
        f"{tmp_path}/urls"
    )
    assert (
        main(f"archive --pages {tmp_path}/pages --output {tmp_path}/archive".split())
        == 0
    )
    assert (
        main(
            f"fetch --urls {tmp_path}/urls --archive {tmp_path}/archive --output {tmp_path}/found".split()
        )
        == 0
    )
    fetched_df = read_table(spark, f"{tmp_path}/found")
    assert to_tuples(fetched_df.select("page_id", "refers_to", "payload")) == [
        (1, 2, b"<p>a</p>")
    ]


def test_format_chats_writes_loss_mask(spark, tmp_path):
    # Synthetic conversation turns.
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).write.parquet(f"{tmp_path}/turns")
    assert (
        main(
            f"format-chats --train-on-end --turns {tmp_path}/turns --output {tmp_path}/chats".split()
        )
        == 0
    )
    [chat] = read_table(spark, f"{tmp_path}/chats").collect()
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Hello<|im_end|>"
    ]
