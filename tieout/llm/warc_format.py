"""Binary format of Zstandard-compressed WARC files: a dictionary frame followed by one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the first of the 16 skippable frame types, and the dictionary frame.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"
_READ_AHEAD_BYTES = 2**22


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, the HTTP head (if any) and the payload."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes


class BufferedFileView:
    """A view of a seekable file that supports byte slicing and buffers only one window in memory."""

    def __init__(self, file: BinaryIO, size: int, read_ahead: int = _READ_AHEAD_BYTES):
        self._file = file
        self._size = size
        self._read_ahead = read_ahead
        self._start, self._window = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key: slice) -> memoryview:
        start, stop, _ = key.indices(self._size)
        if start < self._start or stop > self._start + len(self._window):
            self._file.seek(start)
            self._start, self._window = start, memoryview(
                self._file.read(max(stop - start, self._read_ahead))
            )
        return self._window[start - self._start : stop - self._start]


Archive = memoryview | BufferedFileView


def skippable_frame(content: bytes, magic: int = _SKIPPABLE_MAGIC) -> bytes:
    """Wrap ``content`` in a skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def sha1_base32(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding its ``Content-Length`` header."""
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one WARC record, validating its version, headers, length and digests."""
    raw_headers, _, body = content.partition(_BLANK_LINE)
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError(f"unknown version {version[:20]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise ArchiveError(f"malformed header {line[:40]!r}")
        headers[name.lower()] = value.strip(" \t")
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"missing header {', '.join(missing)}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise ArchiveError(f"malformed date {headers['warc-date'][:40]!r}")
    block = body[: -len(_BLANK_LINE)]
    if not body.endswith(_BLANK_LINE) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError(
            f"the frame does not hold one record of length {headers['content-length'][:20]}"
        )

    http_head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    _validate_digest(headers, "warc-block-digest", block)
    # Skip revisit, truncated and segmented records: their digest covers a payload they do not fully contain.
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _validate_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_head, payload)


def _validate_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    algorithm, _, declared_digest = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if declared_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ArchiveError(f"{header_name} does not match")


def read_archive(
    archive: Archive, max_record_bytes: int, byte_range: tuple[int, int] | None = None
) -> Iterator[tuple[int, int, Record | ArchiveError]]:
    """Yield ``(offset, length, record or error)`` for each record frame.

    Reading continues after an invalid record, but stops if an error prevents locating the next frame.
    Given a ``byte_range`` from :func:`split_frame_ranges`, only the dictionary and that range are read.
    """
    decompressor, (start, stop) = None, byte_range or (0, len(archive))
    while start < stop:
        end = len(archive)
        try:
            decompressor = decompressor or _create_decompressor(
                archive, max_record_bytes
            )
            magic, end = _scan_frame(archive, start)
            if magic == _FRAME_MAGIC:
                yield start, end - start, parse_record(
                    _decompress_frame(
                        decompressor, archive[start:end], max_record_bytes
                    )
                )
        except (ArchiveError, zstandard.ZstdError) as exc:
            yield start, end - start, ArchiveError(str(exc))
        start = end


def split_frame_ranges(
    archive: Archive, split_bytes: int, max_record_bytes: int
) -> Iterator[tuple[int, int]]:
    """Split the archive into frame-aligned byte ranges of about ``split_bytes``, without decompressing records.

    An error that prevents locating the next frame falls in the last range, where :func:`read_archive` reports it.
    """
    split_start = offset = 0
    with suppress(ArchiveError, zstandard.ZstdError):
        _create_decompressor(archive, max_record_bytes)
        while offset < len(archive):
            if offset - split_start >= split_bytes:
                yield split_start, offset
                split_start = offset
            _, offset = _scan_frame(archive, offset)
    yield split_start, len(archive)


def _scan_frame(archive: Archive, start: int) -> tuple[int, int]:
    """Return a frame's magic number and end offset, parsing only its frame and block headers."""

    def read_uint(offset: int, width: int) -> int:
        if offset + width > len(archive):
            raise ArchiveError("the archive ends inside a frame")
        return int.from_bytes(archive[offset : offset + width], "little")

    magic = read_uint(start, 4)
    if magic & ~0xF == _SKIPPABLE_MAGIC:
        end = start + 8 + read_uint(start + 4, 4)
    elif magic == _FRAME_MAGIC:
        checksum_bytes = 4 if read_uint(start + 4, 1) & 0b100 else 0
        end = start + zstandard.frame_header_size(archive[start : start + 18])
        is_last_block = False
        while not is_last_block:
            header = read_uint(end, 3)
            is_last_block = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            end += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        end += checksum_bytes
    else:
        raise ArchiveError(f"no frame starts with {magic:#010x}")
    if end > len(archive):
        raise ArchiveError("the archive ends inside a frame")
    return magic, end


def _create_decompressor(
    archive: Archive, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the dictionary in the first frame, if any. The dictionary may be compressed."""
    magic, end = _scan_frame(archive, 0)
    if magic != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    dictionary = archive[8:end]
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, max_bytes
        )
    return zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(bytes(dictionary), zstandard.DICT_TYPE_FULLDICT)
    )


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)
