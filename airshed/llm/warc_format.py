"""Read and write Zstandard-compressed WARC files (ISO 28500 and the IIPC "Zstandard WARC" spec).

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each
subsequent frame contains one record, so a corrupt record does not affect adjacent records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 256 << 20

# Magic numbers for data frames, skippable frames and the dictionary frame.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DOUBLE_CRLF = b"\r\n\r\n"
_RLE_BLOCK_TYPE = 1


class ArchiveError(ValueError):
    """An archive or one of its records is malformed."""


class WarcRecord(NamedTuple):
    """A parsed record: WARC headers, HTTP headers and payload. Header names are lowercase."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGICS.start) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, setting Content-Length and omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return b"".join(
        [b"\r\n".join([_VERSIONS[-1], *lines]), _DOUBLE_CRLF, block, _DOUBLE_CRLF]
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, WarcRecord | ArchiveError]]:
    """Yield the frame offset of each record along with the parsed record or its error.

    Only one record is held in memory at a time. A framing error is unrecoverable, so it is yielded
    as the last item.
    """
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        try:
            frame_type, content = _read_frame(stream, magic, max_record_bytes)
            if frame_type == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(content, max_record_bytes)
        except (ArchiveError, zstandard.ZstdError) as error:
            yield offset, ArchiveError(str(error))
            return
        if frame_type == DATA_MAGIC:
            try:
                yield offset, parse_record(
                    _decompress(decompressor, content, max_record_bytes)
                )
            except (ArchiveError, zstandard.ZstdError) as error:
                yield offset, ArchiveError(str(error))


def parse_record(data: bytes) -> WarcRecord:
    """Parse one record, validating its version, required headers, length, terminator and digest."""
    head, _, rest = data.partition(_DOUBLE_CRLF)
    version, _, raw_headers = head.partition(b"\r\n")
    if version not in _VERSIONS:
        raise ArchiveError(f"unknown version line {version[:20]!r}")
    headers = _parse_headers(raw_headers, strict=True)
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"missing headers: {', '.join(missing)}")
    if not rest.endswith(_DOUBLE_CRLF):
        raise ArchiveError("the record does not end with a blank line")
    block = rest.removesuffix(_DOUBLE_CRLF)
    content_length = headers["content-length"]
    if parse_header_int(content_length) != len(block):
        raise ArchiveError(
            f"Content-Length is {content_length}, but the block has {len(block)} bytes"
        )

    record = WarcRecord(headers, {}, block)
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_DOUBLE_CRLF)
        record = WarcRecord(headers, _parse_headers(http_head, strict=False), payload)
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    has_full_payload = (
        headers["warc-type"] != "revisit" and "warc-truncated" not in headers
    )
    if (
        has_full_payload
        and algorithm.lower() == "sha1"
        and not _matches_digest(record.payload, digest)
    ):
        raise ArchiveError("the payload does not match its digest")
    return record


def parse_header_int(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if missing or invalid."""
    if value is None or not re.fullmatch(r"-?[0-9]{1,19}", value):
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def _matches_digest(payload: bytes, digest: str) -> bool:
    is_hexadecimal = len(digest) == 40
    actual = (
        hashlib.sha1(payload).hexdigest() if is_hexadecimal else sha1_base32(payload)
    )
    return digest.upper() == actual.upper()


def _parse_headers(raw_headers: bytes, strict: bool) -> dict[str, str]:
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            headers[name.lower()] = value.strip(" \t")
        elif strict:
            raise ArchiveError(f"malformed header line {line[:40]!r}")
    return headers


def _read_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> tuple[int, bytes]:
    """Return the frame type and either the full data frame or a skippable frame's content."""
    frame = bytearray(magic)

    def read_exact(num_bytes: int) -> bytes:
        if len(frame) + num_bytes > max_bytes:
            raise ArchiveError(f"a frame is larger than {max_bytes} bytes")
        if len(chunk := stream.read(num_bytes)) < num_bytes:
            raise ArchiveError("the archive ends inside a frame")
        frame.extend(chunk)
        return chunk

    frame_type = int.from_bytes(magic, "little")
    if frame_type in SKIPPABLE_MAGICS:
        return frame_type, read_exact(int.from_bytes(read_exact(4), "little"))
    if frame_type != DATA_MAGIC:
        raise ArchiveError(f"no frame starts with {magic.hex()}")
    read_exact(1)
    read_exact(zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        header = int.from_bytes(read_exact(3), "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        read_exact(1 if block_type == _RLE_BLOCK_TYPE else block_size)
    read_exact(4 * has_checksum)
    return frame_type, bytes(frame)


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"a record is larger than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)
