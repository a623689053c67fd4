"""Read and write Zstandard-compressed WARC archives of web pages."""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.llm import warc_format
from tieout.llm.frames import Batches, map_batches, slice_batches
from tieout.llm.warc_format import Archive, ArchiveError, BufferedFileView, Record
from tieout.operators.skew import join_summary
from tieout.sources.filesystem import qualify_path
from tieout.sources.workspace import materialize

RECORD_SCHEMA = """
    archive string, offset bigint, frame_bytes bigint, record_id string, record_type string, target_uri string,
    refers_to string, headers map<string, string>, payload binary, payload_bytes bigint, payload_digest string,
    error string
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_DICTIONARY_BYTES = 2**16
_DICTIONARY_PAGES = 500
_DICTIONARY_PAGE_BYTES = 2**15
_BATCH_BYTES = 2**22
# Maps Spark URI schemes to Arrow's, for file systems that support seeking from a Python task.
_SEEKABLE_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

# (archive path, archive contents, byte range to decode or None for the whole archive)
_ArchiveSplit = tuple[str, Archive, tuple[int, int] | None]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 8 * 2**20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits that refer to it. Each file is a complete archive of
    about ``archive_bytes`` and starts with a compression dictionary, unless there are too few pages to train
    one. Files are written through Spark's commit protocol, so a lost executor leaves no partial or duplicate
    archives. They keep Spark's ``part-*`` names.

    Null html is written as an empty payload and a null url as ``about:blank``. Characters that are invalid
    in a URI are percent-encoded. A page with a null id is always a response. Duplicate rows are all
    written, with the same record id.
    A very large page produces a larger archive, extra columns are ignored, and empty input writes no records.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("bigint"), "url", coalesce("html", lit("")).alias("text")
    )
    dictionary = _train_dictionary(pages, warc_date)

    hashed = pages.withColumn("digest", unhex(sha2("text", 256)))
    eligible = hashed.where(
        col("page_id").isNotNull() & (octet_length("text") >= min_revisit_bytes)
    )
    digests = materialize(eligible.select("page_id", "digest"))
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    revisits = join_summary(digests, originals.where("copies > 1"), ["digest"]).where(
        "page_id != original"
    )
    pages_to_write = hashed.join(
        materialize(revisits.drop("copies").distinct()), ["page_id", "digest"], "left"
    )

    def compress_batches(batches: Batches) -> Batches:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        frames = bytearray()
        for batch in slice_batches(batches):
            for page in batch.to_pylist():
                frames += compressor.compress(_page_record(warc_date, **page))
                if len(frames) >= archive_bytes:
                    yield _archive_row(dictionary, frames)
                    frames.clear()
        if frames:
            yield _archive_row(dictionary, frames)

    archives = map_batches(
        pages_to_write.drop("digest"), compress_batches, "content binary"
    )
    archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir, "none", "\n")


def _archive_row(dictionary: bytes, frames: bytearray) -> pa.RecordBatch:
    dictionary_frame = warc_format.skippable_frame(
        zstandard.compress(dictionary), warc_format.DICTIONARY_MAGIC
    )
    # Spark's text writer appends a newline, which becomes the content of this trailing skippable frame.
    trailer = warc_format.skippable_frame(b"\n")[:-1]
    return pa.record_batch(
        {
            "content": [
                b"".join([dictionary_frame if dictionary else b"", frames, trailer])
            ]
        }
    )


def _train_dictionary(pages: DataFrame, warc_date: str) -> bytes:
    """Train a dictionary on a few hundred small pages. It affects the compression ratio, never record contents."""
    samples = pages.where(octet_length("text") <= _DICTIONARY_PAGE_BYTES).take(
        _DICTIONARY_PAGES
    )
    records = [_page_record(warc_date, *page) for page in samples]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    text: str,
    original: int | None = None,
) -> bytes:
    payload = text.encode()
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'unknown' if page_id is None else page_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None:
        return warc_format.format_record(headers, http_head.encode() + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}>",
    }
    return warc_format.format_record(headers, http_head.encode())


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from record ids generated by :func:`write_archives`; return null for any other id."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 2**30,
    split_bytes: int | None = 32 * 2**20,
) -> DataFrame:
    """Read the archives under ``path`` into a DataFrame with :data:`RECORD_SCHEMA`, one row per record.

    Frame checksums, required headers, lengths and digests are validated. In ``strict`` mode, invalid data fails
    the job and reports the archive and offset; otherwise it produces a row with ``error`` set.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even for a revisit,
    whose own ``payload`` is null; see :func:`resolve_revisits`. An empty file produces no rows.

    Archives larger than ``split_bytes`` have no size limit: their frame headers are scanned first, then splits of
    that size are decoded in parallel, a few megabytes at a time. Tasks open these files directly, using Arrow's
    credentials for the file system. If Arrow does not support the file system, or ``split_bytes`` is ``None``, Spark
    reads each archive whole, which limits it to 2 GB. Both read paths return the same rows.
    """
    files = spark.read.format("binaryFile").load(path)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    decode = partial(
        _decode_splits, schema=schema, strict=strict, max_record_bytes=max_record_bytes
    )

    def iter_whole_files(batches: Batches) -> Iterator[_ArchiveSplit]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield name, memoryview(content.as_buffer()).cast("B"), None

    def iter_file_splits(batches: Batches) -> Iterator[_ArchiveSplit]:
        for batch in batches:
            for row in batch.to_pylist():
                with _opened(row["path"]) as archive:
                    yield row["path"], archive, (row["start"], row["stop"])

    def plan_splits(batches: Batches) -> Batches:
        for name in (name for batch in batches for name in batch["path"].to_pylist()):
            with _opened(name) as archive:
                starts, stops = zip(
                    *warc_format.split_frame_ranges(
                        archive, split_bytes, max_record_bytes
                    )
                )
            yield pa.record_batch(
                {
                    "path": [name] * len(starts),
                    "start": list(starts),
                    "stop": list(stops),
                }
            )

    def read_records(
        df: DataFrame, iter_splits: Callable[[Batches], Iterator[_ArchiveSplit]]
    ) -> DataFrame:
        return map_batches(
            df, lambda batches: decode(iter_splits(batches)), RECORD_SCHEMA
        )

    can_split = (
        split_bytes and qualify_path(spark, path).partition(":")[0] in _SEEKABLE_SCHEMES
    )
    is_large = col("length") > split_bytes
    large_file_bytes = (
        can_split and files.where(is_large).agg(F.sum("length")).first()[0]
    )
    if not large_file_bytes:
        return read_records(files.select("path", "content"), iter_whole_files)
    splits = map_batches(
        files.where(is_large).select("path"),
        plan_splits,
        "path string, start bigint, stop bigint",
    )
    # Split rows are tiny but expensive to process, so set the partition count explicitly instead of relying on AQE.
    splits = materialize(splits).repartition(math.ceil(large_file_bytes / split_bytes))
    return read_records(
        files.where(~is_large).select("path", "content"), iter_whole_files
    ).union(read_records(splits, iter_file_splits))


@contextmanager
def _opened(name: str) -> Iterator[BufferedFileView]:
    scheme, _, location = name.partition(":")
    filesystem, path = FileSystem.from_uri(
        f"{_SEEKABLE_SCHEMES[scheme]}:{quote(location, '/:@')}"
    )
    with filesystem.open_input_file(path) as file:
        yield BufferedFileView(file, file.size())


def _decode_splits(
    parts: Iterator[_ArchiveSplit],
    schema: pa.Schema,
    strict: bool,
    max_record_bytes: int,
) -> Batches:
    rows, buffered_bytes = [], 0
    for name, archive, byte_range in parts:
        for offset, length, result in warc_format.read_archive(
            archive, max_record_bytes, byte_range
        ):
            if strict and isinstance(result, ArchiveError):
                raise ArchiveError(f"{name} at offset {offset}: {result}")
            fields = (
                {"error": str(result)}
                if isinstance(result, ArchiveError)
                else _record_fields(result)
            )
            rows.append(
                {"archive": name, "offset": offset, "frame_bytes": length, **fields}
            )
            buffered_bytes += 2**10 + len(fields.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_fields(record: Record) -> dict:
    headers = record.headers
    if headers["warc-type"] == "revisit":
        algorithm, _, declared_digest = (
            headers.get("warc-payload-digest", "").upper().partition(":")
        )
        match = _HTTP_LENGTH.search(record.http_head)
        payload = None
        size = match and int(match[1])
        digest = declared_digest if algorithm == "SHA1" else None
    else:
        payload = record.payload
        size = len(record.payload)
        digest = warc_format.sha1_base32(record.payload)
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from the record it refers to, or null if that record is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    payloads = non_revisits.groupBy(col("record_id").alias("refers_to")).agg(
        F.max("payload").alias("payload")
    )
    return non_revisits.unionByName(
        join_summary(
            records.where(is_revisit).drop("payload"), payloads, ["refers_to"], "left"
        )
    )
