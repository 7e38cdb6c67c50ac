"""Executor-side access to archive files on any file system that Arrow supports."""

from __future__ import annotations

import functools
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

_MAX_OPEN_FILES = 64
_BUFFER_BYTES = 8 * 1024 * 1024
_PIECE_BYTES = 16 * 1024


class ArchiveFiles:
    """Writes new files and reads byte ranges from completed ones, using paths relative to the archive folder."""

    def __init__(self, folder_uri: str) -> None:
        self._system, self._folder = FileSystem.from_uri(folder_uri)
        self._opened = functools.lru_cache(_MAX_OPEN_FILES)(
            self._system.open_input_file
        )

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` on success."""
        path = f"{self._folder}/{name}"
        self._system.create_dir(posixpath.dirname(path))
        with self._system.open_output_stream(
            f"{path}.open", compression=None
        ) as stream:
            yield stream
        self._system.move(f"{path}.open", path)

    def stream(self, name: str) -> Iterator[bytes]:
        """Stream an entire file in small chunks."""
        path = f"{self._folder}/{name}"
        with self._system.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            yield from iter(functools.partial(file.read, _PIECE_BYTES), b"")

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        file = self._opened(f"{self._folder}/{name}")
        return file.read_at(file.size() if length is None else length, offset)


def unique_file_name(subfolder: str) -> str:
    """Return a file name unique across task attempts. The file is only used if Spark accepts the attempt that wrote it."""
    return f"{subfolder}/{uuid.uuid4().hex}"
