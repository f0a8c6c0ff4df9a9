"""Encode, parse and split WARC (ISO 28500) files with one gzip member per record."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Magic bytes at the start of a deflate-compressed gzip member.
GZIP_MAGIC = b"\x1f\x8b\x08"

# Maximum size of a deflate stored block, which holds incompressible data verbatim.
MAX_STORED_BYTES = 65535

_VERSION = re.compile(rb"WARC/\d")
_READ_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode() + body


def parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into headers and body. Duplicate headers keep the last value."""
    header_bytes, _, body = content.partition(b"\r\n\r\n")
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a WARC record as a single gzip member."""
    record = build_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + b"\r\n\r\n"
    )
    return gzip.compress(record, level, mtime=0)


def read_range(
    file: BinaryIO, start: int, stop: int, file_size: int
) -> Iterator[Record]:
    """Yield the records that start in the byte range [start, stop), even if they end past it.

    Ranges that partition a file yield each record exactly once. If the file is corrupt, at least
    one range raises ``CorruptArchiveError``. To guarantee this, each range also reads slightly
    past its last record.
    """
    offset = _find_first_boundary(file, start, stop, file_size) if start else 0
    if offset < stop:
        for record in _iter_records(file, offset, stop):
            yield record
            offset = record.end
        if offset < stop or not _is_boundary(file, offset, file_size):
            raise CorruptArchiveError(
                f"no valid record at or shortly after byte {offset}"
            )


def _find_first_boundary(file: BinaryIO, start: int, stop: int, file_size: int) -> int:
    """Return the offset of the first record boundary in a range, or ``stop`` if there is none."""
    for chunk_start in range(start, stop, _READ_BYTES):
        file.seek(chunk_start)
        data = file.read(min(_READ_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1)
        for candidate in re.finditer(GZIP_MAGIC, data):
            if _is_boundary(file, chunk_start + candidate.start(), file_size):
                return chunk_start + candidate.start()
    return stop


def _is_boundary(file: BinaryIO, offset: int, file_size: int) -> bool:
    """Check that consecutive valid records from ``offset`` exceed a stored block or reach EOF.

    A single valid record can be a false positive: a payload may be a nested archive whose gzip
    members are stored verbatim in the outer member. Such a run cannot extend past its stored block.
    """
    min_end = min(offset + MAX_STORED_BYTES + 1, file_size)
    return (
        max(
            (record.end for record in _iter_records(file, offset, min_end)),
            default=offset,
        )
        >= min_end
    )


def _iter_records(file: BinaryIO, offset: int, stop: int) -> Iterator[Record]:
    while offset < stop and (record := _decode_record(file, offset)):
        yield record
        offset = record.end


def _decode_record(file: BinaryIO, offset: int) -> Record | None:
    """Decode the record at ``offset``, or return None if its checksum or headers are invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        data = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(data)
        except zlib.error:
            return None
        if not data or len(content) > len("WARC/") and not _VERSION.match(content):
            return None
    headers, body = parse_message(bytes(content))
    length = headers.get("content-length", "")
    if "warc-type" not in headers or not length.isdecimal():
        return None
    block = body[: int(length)]
    trailer = body[int(length) :]
    if len(block) < int(length) or trailer.strip(b"\r\n"):
        return None
    return Record(offset, file.tell() - len(decompressor.unused_data), headers, block)
