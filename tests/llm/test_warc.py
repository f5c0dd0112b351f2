"""Tests for WARC round trips, interoperability and corruption handling. All pages are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException

from airshed.llm import queries, warc
from airshed.llm.warc_format import (
    DICTIONARY_MAGIC,
    ArchiveError,
    parse_record,
    read_records,
    build_skippable_frame,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_first_column,
    generate_text,
    with_conflicting_columns,
)

NOON = datetime(2024, 1, 30, 12, tzinfo=timezone.utc)
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-01-30\r\n"
    b"Note: folded\r\n\tline\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.coalesce(2))


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_payloads_and_errors(data, **limits):
    items = read_records(io.BytesIO(data), **limits)
    return [
        str(item) if isinstance(item, ArchiveError) else item.payload
        for _, item in items
    ]


def test_duplicate_payloads_are_stored_once_under_max_page_id(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, RECORD.decode(), "y" * 3_000_000]
    texts += [generate_text(n % 40, 90) for n in range(99)]
    rows = [
        (n, None if n % 7 else f"http://example.org/{n}", html)
        for n, html in enumerate(texts)
    ]
    rows += [rows[20], rows[-1], (None, None, "one"), (None, None, "alone")]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def expected_record(page_id, html):
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == html and n is not None
        ]
        canonical_id = max(matching_ids, default=None)
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        return page_id, len(html.encode()), digest(html), *type_and_reference

    actual = queries.warc_round_trip(spark, str(tmp_path)).collect()
    assert sort_by_first_column(actual) == sort_by_first_column(
        expected_record(n, html or "") for n, _, html in rows
    )


def test_archive_starts_with_dictionary_and_streamed_read_matches_buffered(
    spark, tmp_path
):
    rows = [
        (n, f"http://example.org/é {n}\r\nX: y", generate_text(n, 300))
        for n in range(200)
    ]
    output_dir = tmp_path / "with space"
    warc.write_archives(make_pages_df(spark, rows).coalesce(1), str(output_dir), NOON)
    (archive,) = output_dir.glob("*.warc.zst")
    data = archive.read_bytes()
    assert int.from_bytes(data[:4], "little") == DICTIONARY_MAGIC
    dictionary = zstandard.ZstdCompressionDict(
        data[8 : 8 + int.from_bytes(data[4:8], "little")]
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        data, read_across_frames=True
    )
    assert reader.read().count(b"WARC-Date: 2024-01-30T12:00:00Z\r\n") == len(rows)

    escaped_url = "http://example.org/é%20{}%0D%0AX:%20y"
    expected = [(n, escaped_url.format(n), html.encode()) for n, _, html in rows]
    for limit in (0, 1 << 30):
        records_df = warc.read_archives(
            spark, str(output_dir), max_buffered_bytes=limit
        )
        assert (
            sort_by_first_column(
                records_df.select("page_id", "url", "payload").collect()
            )
            == expected
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")]
    warc.write_archives(
        make_pages_df(spark, rows), str(tmp_path / "out"), NOON, min_revisit_bytes=5
    )
    records = (
        warc.read_archives(spark, str(tmp_path / "out")).orderBy("page_id").collect()
    )
    assert [record.payload for record in records] == [b"tiny", b"tiny", None, b"large"]
    assert records[2].headers["warc-refers-to"] == records[3].record_id


# The records below are corrupted on purpose.
@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"WARC-Date", b"Other", "missing headers: warc-date"),
        (b"Length: 5", b"Length: 6", "block has 5 bytes"),
        (b"Length: 5", b"Length: five", "block has 5 bytes"),
        (b"Note:", b"Note", "malformed"),
        (b"hello\r\n\r\n", b"hello", "blank line"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "Content-Length is 5"),
        (b"Note:", b"WARC-Payload-Digest: sha1:AAAA\r\nNote:", "digest"),
    ],
)
def test_invalid_records_raise_descriptive_errors(old, new, complaint):
    assert parse_record(RECORD).headers["note"] == "folded line"
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_loads_compressed_dictionary():
    samples = [RECORD + generate_text(n, 50).encode() for n in range(200)]
    dictionary = zstandard.train_dictionary(2048, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = build_skippable_frame(
        zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC
    )
    assert (
        read_payloads_and_errors(
            dictionary_frame + frame + build_skippable_frame(b"note") + frame
        )
        == [b"hello"] * 2
    )
    assert "mismatch" in read_payloads_and_errors(frame)[0]


def test_corrupt_frames_do_not_affect_other_records():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    first, second, third, last = read_payloads_and_errors(
        frame + corrupt_frame + frame + frame[:-6]
    )
    assert first == third == b"hello"
    assert "checksum" in second and "ends inside" in last
    assert "no frame starts" in read_payloads_and_errors(frame + b"junk")[1]
    decompression_bomb = zstandard.compress(bytes(1 << 20))
    assert (
        "record is larger"
        in read_payloads_and_errors(decompression_bomb + frame, max_record_bytes=1000)[
            0
        ]
    )


def test_invalid_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    valid_frame = zstandard.compress(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame + zstandard.compress(b"not a record") + valid_frame
    )
    with pytest.raises(PythonException, match=f"a.warc.zst at byte {len(valid_frame)}"):
        warc.read_archives(spark, str(tmp_path)).collect()
    rows = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert [row.error is None for row in rows] == [True, False, True]
