"""WARC 1.1 records, each stored as a separate gzip member to support range reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pricewright.errors import InvalidInput

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension fields for a page's ID and the ID of the page it duplicates.
PAGE_ID_FIELD = "WARC-Page-ID"
REFERS_TO_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"

# Header fields used by readers. Field names are case-insensitive in the WARC standard.
_READ_FIELDS = (
    "Content-Length",
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Target-URI",
    "WARC-Payload-Digest",
    "WARC-Refers-To",
)
_CANONICAL_FIELD_NAMES = {name.lower(): name for name in _READ_FIELDS}

_HEADER_TERMINATOR = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Fields set to None are omitted when serializing."""

    fields: Mapping[str, object]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body: the content block without its HTTP headers."""
        return self.block.partition(_HEADER_TERMINATOR)[2]

    def number(self, field: str) -> int | None:
        return int(self.fields[field]) if field in self.fields else None

    def contradicts(self, digest: str) -> bool:
        """Return True if the record declares a SHA-1 (Base32 or hex) that differs from the given ``payload_digest`` result."""
        algorithm, _, declared_digest = (
            self.fields.get("WARC-Payload-Digest", "").upper().partition(":")
        )
        return (
            algorithm == "SHA1"
            and declared_digest != digest
            and declared_digest != base64.b32decode(digest).hex().upper()
        )

    def to_member(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
        return compress(
            "\r\n".join(lines).encode()
            + _HEADER_TERMINATOR
            + self.block
            + _HEADER_TERMINATOR
        )

    @classmethod
    def parse(cls, content: bytes) -> Record:
        header, _, body = content.partition(_HEADER_TERMINATOR)
        version, *lines = header.decode(errors="replace").split("\r\n")
        raw_fields = (line.partition(":") for line in lines)
        fields = {
            _CANONICAL_FIELD_NAMES.get(name.lower(), name): value.strip(" \t")
            for name, _, value in raw_fields
        }
        if not version.startswith("WARC/") or fields.get("Content-Length") != str(
            len(body) - len(_HEADER_TERMINATOR)
        ):
            raise InvalidInput("a gzip member does not hold one whole WARC record")
        return cls(fields, body[: -len(_HEADER_TERMINATOR)])


def scan_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, length, record) for each gzip member in a file streamed as byte chunks."""
    start = position = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffer = []
    for chunk in chunks:
        while chunk:
            buffer.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, position - start, Record.parse(b"".join(buffer))
                start = position
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                buffer = []
    if position > start:
        raise InvalidInput("the archive is damaged: a file ends within a record")


def build_http_headers(content_length: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that web archives use to identify payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compress(content: bytes) -> bytes:
    return gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)


def decompress(member: bytes) -> bytes:
    try:
        return gzip.decompress(member)
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise InvalidInput(f"the archive is damaged: {error}") from error
