"""Tests for WARC archives and their CDXJ index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import shutil

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pricewright import InvalidInput
from pricewright.llm.queries import archived_pages
from pricewright.llm.warc.records import Record, payload_digest
from pricewright.llm.warc.urls import url_key
from pricewright.llm.warc.writing import write_archive
from pricewright.support.frames import create_small_dataframe
from tests.helpers import to_tuples

PAGE_COLUMNS = "page_id long, url string, html string"
HOSTS = (
    "example.com",
    "news.example.com",
    "example-shop.com",
    "examples.com",
    "example.org",
)
PAGES = [
    *(
        (i, f"https://{HOSTS[i % 5]}/{i}", f"<p>página {i % 150}</p>")
        for i in range(200)
    ),
    *((1000 + i, "https://example.net/busy", "ab"[i % 2]) for i in range(100)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("an archive")
    pages_df = create_small_dataframe(spark, PAGES, PAGE_COLUMNS).withColumns(
        {"content": F.lit(1), "payload": F.lit(2)}
    )
    write_archive(
        pages_df, str(path), min_revisit_bytes=2, file_bytes=4000, lines_per_block=7
    )
    return path


def column(spark, name, *values):
    return create_small_dataframe(
        spark, [(value,) for value in values], f"{name} string"
    )


def test_output_is_valid_warc_when_read_sequentially(folder):
    records = []
    for path in folder.glob("records/*"):
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            fields = dict(
                line.decode().strip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            stream.read(int(fields["Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
            records.append(fields)
    record_types = {fields["WARC-Record-ID"]: fields["WARC-Type"] for fields in records}
    assert (
        list(record_types.values()).count("warcinfo") == len(records) - len(PAGES) > 8
    )
    assert [
        record_types[fields["WARC-Refers-To"]]
        for fields in records
        if "WARC-Refers-To" in fields
    ] == ["response"] * 50


def test_secondary_index_has_one_entry_per_sorted_block(folder):
    key_count = 0
    for path in folder.glob("index/*.idx"):
        blocks, keys = path.with_suffix(".cdxj.gz").read_bytes(), []
        for first_key, last_key, offset, length in map(
            bytes.split, path.read_bytes().splitlines()
        ):
            block = [
                line.split()[0]
                for line in gzip.decompress(
                    blocks[int(offset) :][: int(length)]
                ).splitlines()
            ]
            assert (block[0], block[-1]) == (first_key, last_key) and len(block) <= 7
            keys += block
        assert keys == sorted(keys) and keys.count(b"net,example)/busy") < 100
        key_count += len(keys)
    assert key_count == len(PAGES)


def test_lookup_reads_only_requested_byte_ranges_and_detects_corruption(
    spark, tmp_path
):
    archive = write_archive(
        create_small_dataframe(spark, PAGES[:3], PAGE_COLUMNS).coalesce(1),
        str(tmp_path),
    )
    [path] = tmp_path.glob("records/*")
    # Deliberately corrupt the last record.
    path.write_bytes(path.read_bytes()[:-30] + bytes(30))
    intact_df, corrupt_df = (
        archive.read(archive.captures_of_urls(column(spark, "url", PAGES[n][1])))
        for n in (0, 2)
    )
    assert intact_df.count() == 1
    with pytest.raises(PythonException, match="damaged"):
        corrupt_df.collect()


@pytest.mark.parametrize(
    "stated", [hashlib.sha1(b"page").hexdigest(), payload_digest(b"page").lower()]
)
def test_parser_accepts_third_party_header_and_digest_formats(stated):
    header = f"WARC/1.0\r\nwarc-target-uri: caf\xe9\r\nWarc-Payload-Digest: sha1:{stated}\r\ncontent-length: 8\r\n\r\n"
    record = Record.parse(header.encode("latin-1") + b"\r\n\r\npage\r\n\r\n")
    assert (record.fields["WARC-Target-URI"], record.payload) == ("caf�", b"page")
    assert not record.contradicts(payload_digest(b"page")) and record.contradicts(
        payload_digest(b"other")
    )


def test_write_archive_accepts_empty_input_and_rejects_non_empty_directory(
    spark, tmp_path
):
    pages_df = create_small_dataframe(spark, [], PAGE_COLUMNS)
    archive = write_archive(pages_df, str(tmp_path))
    assert archive.read(
        archive.captures_of_urls(column(spark, "url", "example.com"))
    ).isEmpty()
    with pytest.raises(InvalidInput, match="not empty"):
        write_archive(pages_df, str(tmp_path))


def test_url_key_canonicalizes_to_surt(spark):
    expected = {
        "https://www.News.example.com/a?z=1&b=2#top": "com,example,news)/a?b=2&z=1",
        "http://user:word@example.com:80": "com,example)/",
        "example.com.:8080/a b/?": "com,example:8080)/a%20b/",
        None: ")/",
    }
    assert (
        dict(
            to_tuples(
                column(spark, "url", *expected).select("url", url_key(F.col("url")))
            )
        )
        == expected
    )
