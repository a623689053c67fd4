"""Tests for WARC round trips, format compliance and corruption detection. All corrupt inputs are synthetic."""

import base64
import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard

from tests.llm.corpus import create_df, random_text, with_colliding_columns
from tieout.llm import warc, warc_format
from tieout.llm.warc_format import (
    ArchiveError,
    BufferedFileView,
    Record,
    format_record,
    skippable_frame,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2026-01-02T03:04:05Z",
}
VALID_RECORD = format_record(HEADERS, b"hello")


def decode(archive: bytes, max_bytes: int = 2**20) -> list[Record | ArchiveError]:
    return [
        result
        for _, _, result in warc_format.read_archive(memoryview(archive), max_bytes)
    ]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rng = random.Random(1)
    pages = [
        (n, f"http://a.example/{n}", f"<p>{random_text(rng, 150)}</p>")
        for n in range(200)
    ]
    pages += [(n, "http://hot.example/", "<p>same</p>") for n in range(200, 300)]
    pages += [
        (300, None, None),
        (301, "http://a.example/é b\r\nWARC-Type: forged", ""),
        (302, "", "\r\n\r\nWARC/1.1\r\n\x00🙂\r\n\r\n"),
        (303, "http://a.example/long", random_text(rng, 200_000) + " " * 400_000),
        (None, "http://a.example/anonymous", "<p>same</p>"),
        pages[0],
        pages[200],
    ]
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    warc.write_archives(
        with_colliding_columns(create_df(spark, pages, PAGES_SCHEMA)),
        str(archive_dir),
        archive_bytes=30_000,
    )
    return pages, archive_dir


def test_round_trip_restores_every_payload(spark, archived):
    pages, archive_dir = archived
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            n
            for n, _, other_html in pages
            if n is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None)
            if page_id in (canonical_id, None)
            else ("revisit", canonical_id)
        )
        expected[
            page_id,
            *type_and_reference,
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        ] += 1
    actual_df = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir))
    ).select(
        warc.extract_page_id("record_id"),
        "record_type",
        warc.extract_page_id("refers_to"),
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_files_start_with_dictionary_and_decompress_with_standard_zstd(archived):
    pages, archive_dir = archived
    files = list(archive_dir.glob("part-*"))
    record_count = 0
    assert len(files) > 3
    for content in (file.read_bytes() for file in files):
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        decompressed = (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        assert (
            decompressed.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Type: forged" not in decompressed
        )
        record_count += decompressed.count(b"\r\nWARC-Record-ID: ")
    assert record_count == len(pages)


@pytest.mark.parametrize(
    "pages", [[], [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]]
)
def test_small_inputs_need_no_dictionary_and_small_payloads_are_not_deduplicated(
    spark, tmp_path, pages
):
    warc.write_archives(
        create_df(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=3,
    )
    actual = (
        warc.read_archives(spark, str(tmp_path / "out")).orderBy("record_id").collect()
    )
    assert [row.record_type for row in actual] == [
        "response",
        "response",
        "revisit",
        "response",
    ][: len(pages)]


def test_reader_supports_uncompressed_dictionaries_folded_headers_and_frames_without_content_size():
    rng = random.Random(2)
    dictionary = zstandard.train_dictionary(
        2000, [random_text(rng, 100).encode() for _ in range(100)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    record = format_record(HEADERS | {"X-Note": "two\r\n  lines"}, b"hello")
    dictionary_frame = skippable_frame(
        dictionary.as_bytes(), warc_format.DICTIONARY_MAGIC
    )
    (actual,) = decode(
        dictionary_frame + skippable_frame(b"ignored") + compressor.compress(record)
    )
    assert (actual.headers["x-note"], actual.payload) == ("two lines", b"hello")
    assert isinstance(decode(compressor.compress(record))[0], ArchiveError)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Other"), "warc-date"),
        (VALID_RECORD.replace(b"2026-01", b"January"), "date"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "malformed header"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "length"),
        (VALID_RECORD[:-2], "length"),
        (VALID_RECORD + VALID_RECORD, "one record"),
        (
            format_record(HEADERS | {"WARC-Payload-Digest": "sha1:AAAA"}, b"hello"),
            "payload-digest",
        ),
        (
            format_record(HEADERS | {"WARC-Block-Digest": "sha256:00"}, b"hello"),
            "block-digest",
        ),
        (format_record(HEADERS, bytes(2000)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_invalid_record_and_continues(content, complaint):
    error, record = decode(
        zstandard.compress(content) + zstandard.compress(VALID_RECORD), max_bytes=1000
    )
    assert isinstance(error, ArchiveError) and complaint in str(error)
    assert record.payload == b"hello"


def test_truncation_and_bit_flips_never_yield_incorrect_records():
    archive = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    for offset in range(1, len(archive)):
        assert isinstance(decode(archive[:offset])[0], ArchiveError)
        corrupted = (
            archive[:offset] + bytes([archive[offset] ^ 0x41]) + archive[offset + 1 :]
        )
        assert all(
            isinstance(result, ArchiveError) or [result] == decode(archive)
            for result in decode(corrupted)
        )


def test_buffered_range_reads_match_full_read_on_corrupt_archives():
    rng = random.Random(3)
    dictionary = zstandard.train_dictionary(
        400, [random_text(rng, 100).encode() for _ in range(100)]
    )
    dictionary_frame = skippable_frame(
        zstandard.compress(dictionary.as_bytes()), warc_format.DICTIONARY_MAGIC
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    # A payload that is itself a zstd frame must not be mistaken for a record boundary.
    payloads = [b"a", zstandard.compress(VALID_RECORD), b"", b"d"]
    archive = dictionary_frame + b"".join(
        compressor.compress(format_record(HEADERS, payload)) for payload in payloads
    )
    assert len(
        list(warc_format.split_frame_ranges(memoryview(archive), 1, 2**20))
    ) == 1 + len(payloads)
    assert [record.payload for record in decode(archive)] == payloads

    truncated = [archive[:offset] for offset in range(len(archive) + 1)]
    corrupted = [
        archive[:offset] + bytes([archive[offset] ^ 0x41]) + archive[offset + 1 :]
        for offset in range(len(archive))
    ]
    for content in truncated + corrupted:
        file = BufferedFileView(io.BytesIO(content), len(content), read_ahead=16)
        splits = [
            warc_format.read_archive(file, 2**20, frame_range)
            for frame_range in warc_format.split_frame_ranges(file, 100, 2**20)
        ]
        expected = list(warc_format.read_archive(memoryview(content), 2**20))
        assert repr([result for split in splits for result in split]) == repr(expected)


def test_large_archives_are_split_across_tasks_with_identical_results(
    spark, archived, tmp_path
):
    files = sorted(archived[1].glob("part-*"), key=lambda file: file.stat().st_size)
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(VALID_RECORD))
    (tmp_path / "large é 100%.warc.zst").write_bytes(
        files[len(files) // 2].read_bytes()
    )
    unsplit_df, split_df = (
        warc.read_archives(spark, str(tmp_path), split_bytes=size)
        for size in (None, 5000)
    )
    assert (
        split_df.orderBy("archive", "offset").collect()
        == unsplit_df.orderBy("archive", "offset").collect()
    )
    assert (
        split_df.filter("archive LIKE '%large é%'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize("split_bytes", [None, 100])
def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path, split_bytes
):
    valid_frame = zstandard.compress(VALID_RECORD)
    (tmp_path / "damaged.warc.zst").write_bytes(valid_frame + valid_frame[:-3])
    records_df = warc.read_archives(
        spark, str(tmp_path), strict=False, split_bytes=split_bytes
    )
    actual = records_df.select("offset", "error").orderBy("offset").collect()
    assert actual == [(0, None), (len(valid_frame), "the archive ends inside a frame")]
    with pytest.raises(
        Exception, match=f"damaged.warc.zst at offset {len(valid_frame)}"
    ):
        warc.read_archives(spark, str(tmp_path), split_bytes=split_bytes).collect()
