"""Render conversations with a chat template and a loss mask, using vectorized operations on byte buffers."""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.support.arrays import (
    get_string_buffers,
    chunks,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
)
from pricewright.llm.support.columns import TEXT, column_type_ddl, text_or_empty
from pricewright.llm.support.tasks import (
    CHUNK_BYTES,
    Columns,
    rows_to_columns,
    map_batches,
    iter_rows,
    get_shuffle_partitions,
)
from pricewright.support.folders import materialize
from pricewright.support.joins import broadcast_if_small

CONV_ID = "conv_id"

TURNS_PER_SECTION = 2000
PART_BYTES = 4 * 1024 * 1024

_TURN_ORDER = ("lacks_number", "turn", "role", TEXT)
_FORMATTED_SCHEMA = "section int, part long, n_turns long, text string, loss_spans array<struct<start long, end long>>"
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# The segments of a rendered turn, in output order.
_START, _ROLE, _LINE_BREAK, _CONTENT, _END = range(5)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    Every control token begins with ``opener``. In roles and text, each ``opener`` is escaped with a
    trailing backslash to prevent control token injection; removing those backslashes restores the
    original text. A newline in a role is encoded as ``opener`` followed by a caret.

    The loss mask covers the text of ``trained_roles`` turns, plus their ``end`` marker if ``train_on_end`` is set.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    opener: str = "<|"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        for marker in (self.start, self.end):
            if (
                not self.opener
                or not marker.startswith(self.opener)
                or marker == self.opener
            ):
                raise InvalidInput(
                    "a marker must begin with the opener and go on after it"
                )
            if marker[0] in marker[1:] or set(marker) & set("\\^\n"):
                raise InvalidInput(
                    "a marker must not repeat its first character, nor hold escapes or line breaks"
                )

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring(texts, self.opener, self.opener + "\\")

    def escape_role(self, roles: pa.Array) -> pa.Array:
        return pc.replace_substring(self.escape(roles), "\n", self.opener + "^")

    def unescape(self, text: str) -> str:
        return text.replace(self.opener + "^", "\n").replace(
            self.opener + "\\", self.opener
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into one (role, text) pair per turn."""
        *turns, remainder = formatted.split(self.end + "\n")
        if remainder or not all(turn.startswith(self.start) for turn in turns):
            raise InvalidInput("the text was not formatted with this template")
        fields = (turn.removeprefix(self.start).partition("\n") for turn in turns)
        return [(self.unescape(role), self.unescape(text)) for role, _, text in fields]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows as ``text`` with ``loss_spans`` in code point offsets.

    A typical conversation produces one row. One with more than ``turns_per_section`` turns is partitioned
    across tasks by ``section``, and each section is split at turn boundaries into ``part`` rows of about
    ``part_bytes``. Concatenating their text in (section, part) order reconstructs the conversation.

    Null roles and text are treated as empty, and text is never truncated. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are all rendered. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    df = turns.select(
        CONV_ID, F.col("turn").isNull(), "turn", text_or_empty("role"), text_or_empty()
    )
    df = _with_sections(df.toDF(CONV_ID, *_TURN_ORDER), turns_per_section)
    turn_size = (
        F.octet_length("role").cast("long")
        + F.octet_length(TEXT)
        + len(f"{template.start}\n{template.end}\n")
    )
    window = Window.partitionBy(CONV_ID, "section").orderBy(*_TURN_ORDER)
    turn_offset = (
        F.sum(turn_size).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - turn_size
    )
    parts_df = (
        df.withColumn("part", F.floor(turn_offset / part_bytes))
        .groupBy(CONV_ID, "section", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"),
            F.sum(turn_size).alias("size"),
        )
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for sub_batch in (
                batch[chunk] for chunk in chunks(batch["size"].to_numpy(), CHUNK_BYTES)
            ):
                yield sub_batch[CONV_ID], sub_batch["section"], sub_batch[
                    "part"
                ], *_render_turns(sub_batch["turns"], template)

    return map_batches(
        parts_df,
        render_batches,
        f"{CONV_ID} {column_type_ddl(turns, CONV_ID)}, {_FORMATTED_SCHEMA}",
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and return per-conversation counts and checksums to verify its integrity.

    The columns are ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and newline),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss mask) and ``formatted_chars``.
    Hashing is order-dependent, so a conversation's parts are streamed through a single task in small batches.
    """
    parts_df = formatted_df.repartition(CONV_ID).sortWithinPartitions(
        CONV_ID, "section", "part"
    )
    schema = f"{CONV_ID} {column_type_ddl(formatted_df, CONV_ID)}, {_AUDIT_SCHEMA}"
    return map_batches(
        parts_df.select(CONV_ID, TEXT, "loss_spans"),
        functools.partial(_audit_batches, template),
        schema,
    )


def _with_sections(df: DataFrame, turns_per_section: int) -> DataFrame:
    """Add ``section`` by range-partitioning oversized conversations. All others get section 0 and are not sorted."""
    counts_df = df.groupBy(F.col(CONV_ID).alias("endless_id")).count()
    oversized_df = materialize(
        counts_df.filter(F.col("count") > turns_per_section), "endless-conversations"
    )
    if not (n_oversized_turns := oversized_df.agg(F.sum("count")).first()[0]):
        return df.withColumn("section", F.lit(0))

    ids_df = broadcast_if_small(oversized_df.select("endless_id"))
    join_cond = F.col(CONV_ID).eqNullSafe(F.col("endless_id"))
    n_sections = min(
        math.ceil(n_oversized_turns / turns_per_section),
        get_shuffle_partitions(df.sparkSession),
    )
    partitioned_df = df.join(ids_df, join_cond, "semi").repartitionByRange(
        n_sections, CONV_ID, *_TURN_ORDER
    )
    regular_df = df.join(ids_df, join_cond, "anti").withColumn("section", F.lit(0))
    return regular_df.union(
        materialize(
            partitioned_df.withColumn("section", F.spark_partition_id()),
            "endless-turns",
        )
    )


def _render_turns(turn_lists: pa.ListArray, template: ChatTemplate) -> Columns:
    """Return the turn count, rendered text and loss spans for each list of turns."""
    turn_counts = pc.list_value_length(turn_lists).to_numpy().astype(np.int64)
    list_offsets = lengths_to_offsets(turn_counts)
    turns = turn_lists.flatten()
    segments = {
        _START: pa.repeat(template.start, len(turns)),
        _ROLE: template.escape_role(turns.field("role")),
        _LINE_BREAK: pa.repeat("\n", len(turns)),
        _CONTENT: template.escape(turns.field(TEXT)),
        _END: pa.repeat(template.end + "\n", len(turns)),
    }
    n_segments = len(segments)

    byte_lengths = np.column_stack(
        [pc.binary_length(segment) for segment in segments.values()]
    )
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for idx, segment in segments.items():
        output[concat_ranges(byte_offsets[idx:-1:n_segments], byte_lengths[:, idx])] = (
            get_string_buffers(segment)[0]
        )

    char_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.utf8_length(segment) for segment in segments.values()]
        ).ravel()
    )
    loss_turns = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(template.trained_roles, pa.string()))
    )
    row_starts = np.repeat(char_offsets[list_offsets[:-1] * n_segments], turn_counts)[
        loss_turns
    ]
    starts = char_offsets[loss_turns * n_segments + _CONTENT] - row_starts
    ends = (
        char_offsets[loss_turns * n_segments + _END]
        - row_starts
        + (len(template.end) if template.train_on_end else 0)
    )
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        np.searchsorted(loss_turns, list_offsets),
    )
    return (
        turn_counts,
        to_string_array(buffer, byte_offsets[list_offsets * n_segments]),
        spans,
    )


def _audit_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    conversations = itertools.groupby(iter_rows(batches), key=lambda part: part[0])
    return rows_to_columns(
        (conv_id, *_audit_conversation(template, parts))
        for conv_id, parts in conversations
    )


def _audit_conversation(
    template: ChatTemplate, parts: Iterable[tuple]
) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, spans in parts:
        turns = template.parse(formatted)
        loss_text = "".join(
            template.unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
