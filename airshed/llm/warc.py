"""Write web pages to Zstandard-compressed WARC archives and read archives into a DataFrame.

Each task writes one archive through Spark's own file writer, so any file system Spark supports
can be used and task retries leave no duplicate files. Each archive is read by a single task.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.functions.times import as_utc
from airshed.llm import warc_format
from airshed.llm.arrays import CHUNK_BYTES, split_text_batches
from airshed.llm.frames import Batches, sanitize_text
from airshed.llm.warc_format import ArchiveError, WarcRecord, parse_header_int
from airshed.operators.joins import lookup_join
from airshed.sources.files import Location
from airshed.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"
MAX_BUFFERED_BYTES = 128 << 20

_DICTIONARY_BYTES = 32 << 10
_HEADER_BYTES = 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the largest
    id become response records, and the rest become revisit records with no payload. A null
    ``html`` is treated as empty, a null id sorts lowest, and a null ``url`` defaults to
    ``about:blank``.
    """
    warc_date = f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"

    def compress_partition(batches: Batches) -> Batches:
        chunks = (chunk.to_pylist() for chunk in split_text_batches(batches))
        for frames in _compress_archive(
            [_format_page(page, warc_date) for page in chunk] for chunk in chunks
        ):
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})

    # The text writer copies bytes unchanged but needs a line separator, so use a skippable frame.
    frames = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        compress_partition, "frame binary"
    )
    separator = warc_format.build_skippable_frame(b"").decode("ascii")
    frames.select(col("frame").cast("string")).write.text(output_dir, "none", separator)
    location = Location(pages.sparkSession, output_dir)
    for name in location.children():
        if name.endswith(".txt"):
            (location / name).move_to(
                location / (name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            )


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = warc_format.MAX_RECORD_BYTES,
    max_buffered_bytes: int = MAX_BUFFERED_BYTES,
) -> DataFrame:
    """Read any ``*.warc.zst`` files at or below ``path``, returning one row per record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records,
    whose ``payload`` is null. A malformed record fails the job if ``strict``; otherwise it yields
    a row with only ``archive``, ``offset`` and ``error``. Archives above ``max_buffered_bytes`` are
    streamed by Arrow, so they must be on a file system it supports, such as HDFS, S3 or GCS.
    """
    options = {"pathGlobFilter": f"*{ARCHIVE_SUFFIX}", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(path)
    small_files = files.where(col("length") <= max_buffered_bytes).select(
        "path", "content"
    )
    large_files = files.where(col("length") > max_buffered_bytes).select("path")

    def read_rows(batches: Batches) -> Iterator[dict[str, Any]]:
        for batch in batches:
            for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(uri, content) as stream:
                    for offset, record in warc_format.read_records(
                        stream, max_record_bytes
                    ):
                        if strict and isinstance(record, ArchiveError):
                            raise ArchiveError(f"{uri} at byte {offset}: {record}")
                        yield {
                            "archive": uri,
                            "offset": offset,
                            **_record_to_row(record),
                        }

    archives = small_files.unionByName(large_files, allowMissingColumns=True)
    return archives.mapInArrow(
        lambda batches: _to_record_batches(read_rows(batches)),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page for each duplicate payload, grouping by digest, not full text."""
    url = coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url")
    clean_pages = pages.select(
        col("page_id").cast("bigint"), url, sanitize_text("html")
    )
    clean_pages = clean_pages.withColumn("digest", unhex(sha2("text", 256)))
    duplicate_digests = (
        clean_pages.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return lookup_join(
        clean_pages, materialize(duplicate_digests.drop("copies")), "digest", "left"
    ).drop("digest")


def _format_page(page: dict[str, Any], warc_date: str) -> bytes:
    payload = page["text"].encode()
    original = page["original"] or page
    digest = warc_format.sha1_base32(payload)

    def make_record_id(row: dict[str, Any]) -> str:
        name = f"{row['page_id']} {row['url']} {warc_date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original["page_id"] == page["page_id"]:
        return warc_format.format_record(
            headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.format_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _compress_archive(batches: Iterator[list[bytes]]) -> Iterator[list[bytes]]:
    """Yield an archive's frames: a dictionary trained on the first batch, then the records."""
    first_batch, dictionary = next(batches, []), None
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, first_batch, k=256, d=8
        )
        yield [
            warc_format.build_skippable_frame(
                dictionary.as_bytes(), warc_format.DICTIONARY_MAGIC
            )
        ]
    except zstandard.ZstdError:
        # Too few records to train a dictionary, and so few records do not need one.
        pass
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for records in chain([first_batch], batches):
        if records:
            yield [b"".join(map(compressor.compress, records))]


def _open_archive(uri: str, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()))
    filesystem, path = FileSystem.from_uri(quote(uri, safe=":/@="))
    return io.BufferedReader(filesystem.open_input_file(path), CHUNK_BYTES)


def _record_to_row(record: WarcRecord | ArchiveError) -> dict[str, Any]:
    if isinstance(record, ArchiveError):
        return {"error": str(record)}
    headers = record.headers
    is_revisit = headers["warc-type"] == "revisit"
    content_length = parse_header_int(record.http_headers.get("content-length"))
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "page_id": parse_header_int(headers.get("page-id")),
        "refers_to": parse_header_int(headers.get("refers-to-page-id")),
        "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload_bytes": content_length if is_revisit else len(record.payload),
        "payload": None if is_revisit else record.payload,
        "headers": headers,
    }


def _to_record_batches(rows: Iterable[dict[str, Any]]) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"") + _HEADER_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
