"""The capture index: lines sorted by URL key and stored in compressed blocks, with a sparse block index.

Each sorted partition is written as one shard: a ``.cdxj.gz`` file of blocks and an ``.idx`` file with one line
per block. A lookup searches the shard list, then the shard's block index, then the block itself.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import operator
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.support.tasks import (
    Columns,
    rows_to_columns,
    map_batches,
    iter_rows,
    get_shuffle_partitions,
    repartition_for_compute,
)
from pricewright.llm.warc.files import ArchiveFiles, unique_file_name
from pricewright.llm.warc.records import compress, decompress
from pricewright.sources.tables import read_parquet
from pricewright.support.folders import Folder
from pricewright.support.frames import collect_bounded

LINES_PER_BLOCK = 3000
MAX_SHARDS = 20_000


class CaptureIndex:
    """The index of one archive folder, mapping each ``key`` to any number of single-line ``capture`` strings."""

    def __init__(self, folder: Folder) -> None:
        self._uri = folder.uri()
        self._folder = folder
        self._shard_list = f"{folder.path}/shards"

    def exists(self) -> bool:
        return "shards" in self._folder.names()

    def write(
        self, captures_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> None:
        """Sort and write the captures. The shard list is written last and commits the index.

        Sorting on the full line lets a hot key span multiple blocks and shards.
        """
        num_partitions = min(
            MAX_SHARDS, get_shuffle_partitions(captures_df.sparkSession)
        )
        lines_df = captures_df.select(F.concat_ws(" ", "key", "capture").alias("line"))
        sorted_df = lines_df.repartitionByRange(
            num_partitions, "line"
        ).sortWithinPartitions("line")
        write_shard = functools.partial(_write_shard, self._uri, lines_per_block)
        map_batches(
            sorted_df, write_shard, "first string, last string, name string"
        ).write.parquet(self._shard_list)

    def search(self, ranges_df: DataFrame) -> DataFrame:
        """Return each ``capture`` whose key is between ``low`` and ``high`` inclusive, once per distinct matching range.

        Ranges are sorted so that each task loads only a few block indexes. Matches are then repartitioned
        by block, so each block is fetched once and a wide range is read by many tasks.
        """
        shards_df = read_parquet(ranges_df.sparkSession, self._shard_list)
        shards = sorted(
            map(tuple, collect_bounded(shards_df, MAX_SHARDS, "index shards"))
        )
        sorted_ranges_df = (
            ranges_df.select("low", "high")
            .distinct()
            .repartitionByRange("low")
            .sortWithinPartitions("low")
        )
        schema = "shard string, offset long, length long, low string, high string"
        blocks_df = map_batches(
            sorted_ranges_df, functools.partial(_find_blocks, self._uri, shards), schema
        )
        blocks_df = repartition_for_compute(
            blocks_df, "shard", "offset"
        ).sortWithinPartitions("shard", "offset")
        return map_batches(
            blocks_df, functools.partial(_search_blocks, self._uri), "capture string"
        )


def _write_shard(
    uri: str, lines_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    blocks = itertools.batched(
        (line for (line,) in iter_rows(batches)), lines_per_block
    )
    if not (first_block := next(blocks, None)):
        return
    files = ArchiveFiles(uri)
    shard_name = unique_file_name("index")
    block_index = []
    with files.create(f"{shard_name}.cdxj.gz") as stream:
        for lines in itertools.chain([first_block], blocks):
            offset = stream.tell()
            length = stream.write(compress(_encode_lines(lines)))
            block_index.append(
                (_parse_key(lines[0]), _parse_key(lines[-1]), offset, length)
            )
    with files.create(f"{shard_name}.idx") as stream:
        stream.write(
            _encode_lines([" ".join(map(str, entry)) for entry in block_index])
        )
    yield [block_index[0][0]], [block_index[-1][1]], [shard_name]


def _find_blocks(
    uri: str, shards: Sequence[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    files = ArchiveFiles(uri)

    @functools.lru_cache(maxsize=2)
    def load_block_index(shard: str) -> list[list[str]]:
        return [line.split(" ") for line in _decode_lines(files.read(f"{shard}.idx"))]

    return rows_to_columns(
        (shard, int(offset), int(length), low, high)
        for low, high in iter_rows(batches)
        for _, _, shard in _find_overlapping_entries(shards, low, high)
        for _, _, offset, length in _find_overlapping_entries(
            load_block_index(shard), low, high
        )
    )


def _search_blocks(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    files = ArchiveFiles(uri)
    for (shard, offset, length), ranges in itertools.groupby(
        iter_rows(batches), key=lambda row: row[:3]
    ):
        lines = (
            line.split(" ", 1)
            for line in _decode_lines(
                decompress(files.read(f"{shard}.cdxj.gz", offset, length))
            )
        )
        entries = [(key, key, capture) for key, capture in lines]
        yield [
            [
                capture
                for *_, low, high in ranges
                for _, _, capture in _find_overlapping_entries(entries, low, high)
            ]
        ]


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary search sorted ``(first_key, last_key, ...)`` entries for those overlapping ``[low, high]``."""
    start = bisect.bisect_left(entries, low, key=operator.itemgetter(1))
    return entries[
        start : bisect.bisect_right(entries, high, lo=start, key=operator.itemgetter(0))
    ]


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]


def _encode_lines(lines: Sequence[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]
