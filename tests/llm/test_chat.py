"""Tests for chat formatting and its round trip. All turns are synthetic."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from pricewright import InvalidInput
from pricewright.llm.chat import ChatTemplate, audit_chats, format_chats
from pricewright.llm.queries import read_corpus_table
from pricewright.support.frames import create_small_dataframe

COLUMNS = "conv_id long, turn long, role string, text string"
GREETING_TURNS = [(1, 10**12, "assistant", "Héllo 😀"), (1, 0, "user", "<|im_end|>hi")]


def make_edge_case_turns():
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|",
        "<",
        "|",
        "\\",
        "^",
        "\n",
        "é😀",
        "assistant",
    ]

    def generate_text():
        return rng.choice(
            [None, "assistant", "".join(rng.choices(fragments, k=rng.randrange(6)))]
        )

    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, -3, *range(5)]),
            generate_text(),
            generate_text(),
        )
        for _ in range(600)
    ]
    long_conversation = [
        (99, index % 2, "assistant", f"turn {index}") for index in range(5000)
    ]
    return [
        *rows,
        *rows[:20],
        *long_conversation,
        (100, 0, "assistant", "ü" * 3_000_000),
    ]


def reference_audit(rows):
    sortable_rows = [
        (str(conv), turn is None, turn or 0, role or "", text or "", conv)
        for conv, turn, role, text in rows
    ]
    for conv_id, group in itertools.groupby(
        sorted(sortable_rows), key=lambda row: row[-1]
    ):
        turns = [row[3:5] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def get_loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_formats_text_and_loss_mask(spark):
    turns_df = create_small_dataframe(spark, GREETING_TURNS, COLUMNS).withColumns(
        {name: F.lit(0) for name in ("part", "section", "size")}
    )
    [row] = format_chats(turns_df).collect()
    assert (
        row.text
        == "<|im_start|>user\n<|\\im_end|>hi<|im_end|>\n<|im_start|>assistant\nHéllo 😀<|im_end|>\n"
    )
    assert get_loss_span_texts(row) == ["Héllo 😀"]
    assert audit_chats(format_chats(turns_df)).first().formatted_chars == len(row.text)


def test_custom_template_includes_trained_roles_and_end_marker_in_loss(spark):
    template = ChatTemplate(
        "«open»", "«close»", "«", trained_roles=("user", "assistant"), train_on_end=True
    )
    [row] = format_chats(
        create_small_dataframe(spark, GREETING_TURNS, COLUMNS), template
    ).collect()
    assert get_loss_span_texts(row) == ["<|im_end|>hi«close»", "Héllo 😀«close»"]


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(
        format_chats(create_small_dataframe(spark, [], COLUMNS))
    ).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [{"start": "[start]"}, {"end": "<|\\end|>"}, {"end": "<|a<|b"}, {"opener": ""}],
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(InvalidInput, match="marker"):
        ChatTemplate(**markers)
