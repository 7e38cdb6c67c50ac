"""Write pages to a new WARC archive, deduplicating payloads as revisit records."""

from __future__ import annotations

import datetime
import functools
import itertools
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.support.columns import text_or_empty
from pricewright.llm.support.tasks import (
    Columns,
    rows_to_columns,
    map_batches,
    iter_rows,
)
from pricewright.llm.warc import records
from pricewright.llm.warc.captures import (
    RECORD_LOCATION_SCHEMA,
    RECORDS_FOLDER,
    build_index_entries,
)
from pricewright.llm.warc.files import ArchiveFiles, unique_file_name
from pricewright.llm.warc.index import LINES_PER_BLOCK, CaptureIndex
from pricewright.llm.warc.reading import Archive
from pricewright.support.folders import Folder, Scratch
from pricewright.support.joins import join_lookup

# File rollover size recommended by the WARC standard.
TARGET_FILE_BYTES = 1_000_000_000


class _Page(NamedTuple):
    """A page to write. For a revisit, the ``original_*`` fields identify the response it refers to."""

    page_id: int | None
    url: str
    payload: bytes
    record_id: str
    original_id: str | None
    original_page_id: int | None
    original_url: str | None


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> Archive:
    """Write one record per (``page_id``, ``url``, ``html``) row to an empty folder and build the index.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id is
    written as a response and the rest as revisits of it. Null ids sort lowest, ties are broken by a hash of
    the URL, and exact duplicate rows produce identical records. Null HTML and null URLs are treated as
    empty. Pages are never truncated. Other columns are ignored, and empty input produces an empty
    archive. ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise InvalidInput(f"{path} is not empty")
    capture_time = (captured_at or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    write_files = functools.partial(
        _write_files, folder.uri(), f"{capture_time:%Y-%m-%dT%H:%M:%SZ}", file_bytes
    )
    with Scratch(spark, "warc") as scratch:
        locations_df = map_batches(
            _resolve_revisits(pages, min_revisit_bytes, scratch),
            write_files,
            RECORD_LOCATION_SCHEMA,
        )
        CaptureIndex(folder).write(
            build_index_entries(locations_df, scratch), lines_per_block
        )
    return Archive(spark, path)


def _resolve_revisits(
    pages: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Link duplicate payloads to their original record and return the ``_Page`` columns.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    pages = (
        pages.select(
            F.col("page_id").cast("long"),
            text_or_empty("url"),
            text_or_empty("html").cast("binary"),
        )
        .toDF("page_id", "url", "payload")
        .withColumn("content", F.sha2("payload", 256))
        .withColumn(
            "record_id",
            F.sha2(F.concat_ws(" ", "page_id", "content", "url"), 256).substr(1, 32),
        )
    )
    candidates_df = pages.filter(F.octet_length("payload") >= min_revisit_bytes)
    groups_df = candidates_df.groupBy("content").agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals_df = groups_df.filter(F.col("copies") > 1).select(
        "content", "copies", "original.*"
    )
    originals_df = scratch.table(
        originals_df.toDF(
            "content", "copies", "original_page_id", "original_id", "original_url"
        )
    )
    joined_df = join_lookup(pages, originals_df, "content", "copies")
    return joined_df.withColumn(
        "original_id", F.nullif("original_id", "record_id")
    ).select(*_Page._fields)


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def write_records() -> Iterator[tuple]:
        files = ArchiveFiles(uri)
        pages = map(_Page._make, iter_rows(batches))
        for first_page in pages:
            file_name = f"{unique_file_name(RECORDS_FOLDER)}.warc.gz"
            with files.create(file_name) as stream:
                stream.write(_build_warcinfo_record(file_name, date).to_member())
                for page in itertools.chain([first_page], pages):
                    offset = stream.tell()
                    length = stream.write(_build_page_record(page, date).to_member())
                    yield page.page_id, page.url, page.record_id, page.original_id, file_name, offset, length
                    if offset + length >= file_bytes:
                        break

    return rows_to_columns(write_records())


def _build_warcinfo_record(file_name: str, date: str) -> records.Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_urn(uuid.uuid4().hex),
        "WARC-Date": date,
        "WARC-Filename": file_name.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return records.Record(
        fields, b"software: pricewright\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: _Page, date: str) -> records.Record:
    fields = {
        "WARC-Type": "revisit" if page.original_id else "response",
        "WARC-Record-ID": _format_urn(page.record_id),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{records.payload_digest(page.payload)}",
        records.PAGE_ID_FIELD: page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    headers = records.build_http_headers(len(page.payload))
    if not page.original_id:
        return records.Record(fields, headers + page.payload)
    revisit_fields = {
        "WARC-Profile": records.REVISIT_PROFILE,
        "WARC-Refers-To": _format_urn(page.original_id),
        "WARC-Refers-To-Target-URI": _encode_target_uri(page.original_url),
        "WARC-Refers-To-Date": date,
        records.REFERS_TO_PAGE_ID_FIELD: page.original_page_id,
    }
    return records.Record(fields | revisit_fields, headers)


def _format_urn(hex_digits: str) -> str:
    return f"<{uuid.UUID(hex_digits, version=4).urn}>"


def _encode_target_uri(url: str) -> str:
    """Percent-encode the URL as printable ASCII to prevent header injection."""
    return quote(url, safe=string.punctuation) or "about:blank"
