"""Build index entries for newly written records or for records in existing WARC files."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.llm.support.tasks import (
    Columns,
    rows_to_columns,
    map_batches,
    iter_rows,
    repartition_for_compute,
)
from pricewright.llm.warc.files import ArchiveFiles
from pricewright.llm.warc.index import LINES_PER_BLOCK, CaptureIndex
from pricewright.llm.warc.reading import Archive
from pricewright.llm.warc.records import PAGE_ID_FIELD, scan_records
from pricewright.llm.warc.urls import url_key
from pricewright.support.folders import Folder, Scratch
from pricewright.support.frames import create_small_dataframe
from pricewright.support.joins import join_lookup

RECORDS_FOLDER = "records"

# A record's location. For a revisit, ``original_id`` is the ``record_id`` of the original response.
RECORD_LOCATION_SCHEMA = "page_id long, url string, record_id string, original_id string, file string, offset long, length long"


def index_archive(
    spark: SparkSession, path: str, lines_per_block: int = LINES_PER_BLOCK
) -> Archive:
    """Index the response and revisit records in ``records/*.warc.gz``. The folder must not already have an index.

    Each record must be a separate gzip member, as is standard for crawler output. Each task streams entire files.
    """
    folder = Folder(spark, path)
    if CaptureIndex(folder).exists():
        raise InvalidInput(f"{path} has an index already")
    file_names = [
        name
        for name in Folder(spark, f"{path}/{RECORDS_FOLDER}").names()
        if name.endswith(".warc.gz")
    ]
    files_df = repartition_for_compute(
        create_small_dataframe(
            spark, [(f"{RECORDS_FOLDER}/{name}",) for name in file_names], "file string"
        )
    )
    with Scratch(spark, "warc") as scratch:
        locations_df = map_batches(
            files_df,
            functools.partial(_locate_records, folder.uri()),
            RECORD_LOCATION_SCHEMA,
        )
        CaptureIndex(folder).write(
            build_index_entries(locations_df, scratch), lines_per_block
        )
    return Archive(spark, path)


def build_index_entries(locations_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a ``key`` and ``capture`` per record. Revisits include the payload location to avoid a second lookup."""
    locations_df = scratch.table(locations_df)
    revisit_counts_df = locations_df.groupBy(
        F.col("original_id").alias("record_id")
    ).agg(F.count("*").alias("revisits"))
    first_locations_df = locations_df.groupBy("record_id").agg(
        F.min(F.struct("file", "offset", "length")).alias("place")
    )
    originals_df = first_locations_df.join(revisit_counts_df, "record_id").select(
        "record_id", "revisits", "place.*"
    )
    payload_location_cols = ("payload_file", "payload_offset", "payload_length")
    originals_df = scratch.table(
        originals_df.toDF("original_id", "revisits", *payload_location_cols)
    )
    capture = F.to_json(
        F.struct("url", "page_id", "file", "offset", "length", *payload_location_cols)
    )
    resolved_df = join_lookup(locations_df, originals_df, "original_id", "revisits")
    return resolved_df.select(
        url_key(F.col("url")).alias("key"), capture.alias("capture")
    )


def _locate_records(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_locations() -> Iterator[tuple]:
        files = ArchiveFiles(uri)
        for (file,) in iter_rows(batches):
            for offset, length, record in scan_records(files.stream(file)):
                fields = record.fields
                record_type = record.fields["WARC-Type"]
                if record_type in ("response", "revisit"):
                    record_ids = fields["WARC-Record-ID"], (
                        fields.get("WARC-Refers-To")
                        if record_type == "revisit"
                        else None
                    )
                    url = fields["WARC-Target-URI"].strip("<>")
                    yield record.number(
                        PAGE_ID_FIELD
                    ), url, *record_ids, file, offset, length

    return rows_to_columns(iter_locations())
