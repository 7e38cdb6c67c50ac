"""Look up archived pages by URL or domain and fetch them with range reads."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.support.columns import text_or_empty
from pricewright.llm.support.tasks import (
    Columns,
    rows_to_columns,
    map_batches,
    iter_rows,
)
from pricewright.llm.warc.files import ArchiveFiles
from pricewright.llm.warc.index import CaptureIndex
from pricewright.llm.warc.records import (
    PAGE_ID_FIELD,
    REFERS_TO_PAGE_ID_FIELD,
    Record,
    decompress,
    payload_digest,
)
from pricewright.llm.warc.urls import url_key
from pricewright.support.folders import Folder

_LOCATION_COLUMNS = (
    "file",
    "offset",
    "length",
    "payload_file",
    "payload_offset",
    "payload_length",
)
_CAPTURE_SCHEMA = (
    "url string, page_id long, file string, offset long, length long, "
    "payload_file string, payload_offset long, payload_length long"
)
_PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


class Archive:
    """Reads a folder written by ``write_archive``. Tasks open files through Arrow, which must support the file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self._uri = folder.uri()
        self._index = CaptureIndex(folder)

    def captures_of_urls(self, urls_df: DataFrame) -> DataFrame:
        """Return the locations of records that share a URL key with a value in the ``url`` column, once per record."""
        key = url_key(text_or_empty("url"))
        return self._captures(urls_df, key, key)

    def captures_of_domains(self, domains_df: DataFrame) -> DataFrame:
        """Return the record locations for each distinct ``domain`` (on default ports) and its subdomains."""
        host = F.substring_index(url_key(text_or_empty("domain")), ")", 1)
        # In a key, the host is followed by ")" for an exact match or "," for a subdomain; "-" sorts just after both.
        return self._captures(
            domains_df, F.concat(host, F.lit(")")), F.concat(host, F.lit("-"))
        )

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Fetch captures with range reads, in file order within each task.

        The result has ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original response),
        ``payload_digest`` and ``payload``. A revisit resolves to the original response's payload, or nulls if that
        response is not in the archive. A payload that does not match its record's SHA-1 fails the job.
        """
        locations_df = captures_df.select(
            "url", *_LOCATION_COLUMNS
        ).sortWithinPartitions("file", "offset")
        return map_batches(
            locations_df, functools.partial(_read_pages, self._uri), _PAGE_SCHEMA
        )

    def _captures(self, requests_df: DataFrame, low: Column, high: Column) -> DataFrame:
        matches_df = self._index.search(
            requests_df.select(low.alias("low"), high.alias("high"))
        )
        return matches_df.select(
            F.from_json("capture", _CAPTURE_SCHEMA).alias("capture")
        ).select("capture.*")


def _read_pages(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    files = ArchiveFiles(uri)

    def read_record(file: str, offset: int, length: int) -> Record:
        return Record.parse(decompress(files.read(file, offset, length)))

    read_record_cached = functools.lru_cache(maxsize=8)(read_record)

    def read_page(
        url: str, file: str, offset: int, length: int, *payload_location: object
    ) -> tuple:
        record = read_record(file, offset, length)
        record_type = record.fields["WARC-Type"]
        metadata = (
            record.number(PAGE_ID_FIELD),
            url,
            record_type,
            record.number(REFERS_TO_PAGE_ID_FIELD),
        )
        if record_type == "revisit" and None in payload_location:
            return *metadata, None, None
        payload = (
            read_record_cached(*payload_location)
            if record_type == "revisit"
            else record
        ).payload
        if record.contradicts(digest := payload_digest(payload)):
            raise InvalidInput(
                f"the payload of the record at {offset} in {file} does not match its digest"
            )
        return *metadata, digest, payload

    return rows_to_columns(read_page(*capture) for capture in iter_rows(batches))
