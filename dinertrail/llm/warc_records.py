"""Encode and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 20
_DECOMPRESS_CHUNK_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record's ``headers``, keyed by lower-cased name, and its content ``block``."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body, which follows the HTTP headers in the block."""
        return self.block.partition(_BLANK_LINE)[2]


def compress(data: bytes) -> bytes:
    """Compress data into one gzip member. Concatenated members are valid gzip and can be read independently."""
    return zlib.compress(data, _COMPRESSION_LEVEL, _GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress one gzip member."""
    return zlib.decompress(member, _GZIP_WBITS)


def encode_record(
    record_type: str, headers: Mapping[str, object], block: bytes
) -> bytes:
    """Serialise and compress a record with a new id. Headers whose value is None are omitted."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        **headers,
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return compress(_BLANK_LINE.join([head.encode(), block, b""]))


def parse_record(data: bytes) -> Record:
    """Parse an uncompressed record. Raise ``ValueError`` unless the data contains exactly one record."""
    head, _, rest = data.partition(_BLANK_LINE)
    version, *lines = head.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", len(rest)))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    return Record(headers, rest[:length])


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and contents of each gzip member, holding one in memory at a time."""
    start = position = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    while pending := memoryview(stream.read(_READ_BYTES)):
        while pending:
            chunks.append(decompressor.decompress(pending[:_DECOMPRESS_CHUNK_BYTES]))
            consumed = min(len(pending), _DECOMPRESS_CHUNK_BYTES) - len(
                decompressor.unused_data
            )
            position = position + consumed
            pending = pending[consumed:]
            if decompressor.eof:
                yield start, position - start, b"".join(chunks)
                start = position
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                chunks = []
    if position > start:
        raise ValueError(f"the archive ends inside the record at byte {start}")
