"""Read and write WARC 1.1 records and archives compressed with a Zstandard dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame containing
the dictionary, then one frame per record, which allows random access to records by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for the dictionary frame and the start of the skippable frame range.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50
_FRAME_HEADER = struct.Struct("<II")

_END_OF_HEADERS = b"\r\n\r\n"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x1f\x7f]")
_MIN_TRAINING_SAMPLES = 16
_READ_CHUNK_BYTES = 1 << 14


class WarcRecord(NamedTuple):
    """A parsed record: its WARC header fields, HTTP response headers and payload."""

    fields: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting ``None`` fields and percent-encoding control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            escaped = _UNSAFE_IN_FIELD.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )
            lines.append(f"{name}: {escaped}")
    return b"".join(
        ["\r\n".join(lines).encode(), _END_OF_HEADERS, block, _END_OF_HEADERS]
    )


def parse_record(record: bytes) -> WarcRecord:
    """Parse a WARC record. Raises ``ValueError`` on an invalid prefix or ``Content-Length``."""
    header, _, body = record.partition(_END_OF_HEADERS)
    fields = _parse_fields(header)
    length = int(fields.get("Content-Length", -1))
    if not header.startswith(b"WARC/") or body[length:] != _END_OF_HEADERS:
        raise ValueError("Not a whole WARC record")
    http_header, _, payload = body[:length].partition(_END_OF_HEADERS)
    return WarcRecord(fields, _parse_fields(http_header), payload)


def train_dictionary(records: Sequence[bytes], max_size: int, level: int) -> bytes:
    """Train a Zstandard dictionary of at most ``max_size`` bytes.

    Records are repeated if needed to reach the trainer's minimum sample count.
    """
    samples = list(records) * -(-_MIN_TRAINING_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_size, samples, k=256, d=8, level=level
    ).as_bytes()


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary ID."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, zstd_dict, write_checksum=True, write_dict_id=True
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the dictionary frame written at the start of an archive."""
    return _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary)) + dictionary


def build_padding_header(size: int) -> bytes:
    """Build a skippable frame header that tells readers to ignore the next ``size`` bytes."""
    return _FRAME_HEADER.pack(_SKIPPABLE_MAGIC, size)


def read_frames(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed size and content. Raises if the archive is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    view = memoryview(archive)
    offset = 0
    while offset < len(view):
        magic, size = _FRAME_HEADER.unpack_from(view, offset)
        if magic & ~0xF != _SKIPPABLE_MAGIC:
            size, content = _read_frame(decompressor, view[offset:])
            yield offset, size, content
        else:
            offset += _FRAME_HEADER.size
            if magic == _DICTIONARY_MAGIC:
                dictionary = bytes(view[offset : offset + size])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    _, dictionary = _read_frame(
                        zstandard.ZstdDecompressor(), memoryview(dictionary)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        offset += size


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, view: memoryview
) -> tuple[int, bytes]:
    reader = decompressor.decompressobj()
    parts = []
    bytes_read = 0
    while not reader.eof:
        if not (chunk := view[bytes_read : bytes_read + _READ_CHUNK_BYTES]):
            raise ValueError("The archive ends within a record")
        parts.append(reader.decompress(chunk))
        bytes_read += len(chunk)
    return bytes_read - len(reader.unused_data), b"".join(parts)


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name: value.removeprefix(" ") for name, _, value in lines}
