"""Serialize WARC records (ISO 28500) and recover valid records from corrupt archives."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS

REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Each record must fit in a single value of a Spark row. An otherwise valid record above this limit raises an error.
MAX_RECORD_BYTES = 2**30

# Longer corrupt spans are split into chunks of at most this size.
MAX_GAP_BYTES = 2**24

# Gzip members are decompressed one page at a time. Decompressor state (about 40 KB each) is cached for up to
# MAX_BOOKMARKS recently used pages.
PAGE_BYTES = 2**23
MAX_BOOKMARKS = 256

READ_CHUNK_BYTES = 2**14
MAX_SIGNATURE_BYTES = 16

_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_FIELD = re.compile(rb"(?:([\w-]+):|[ \t])([^\r\n]*)\r\n")


class Record(NamedTuple):
    """A validated record with its byte range, or that of its gzip member. Field names are lowercased."""

    start: int
    stop: int
    fields: dict[str, str]
    block: bytes


class CorruptSpan(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    stop: int
    reason: str
    content: bytes


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


class OversizedRecordError(OverflowError):
    """Raised when an otherwise valid record exceeds ``MAX_RECORD_BYTES``."""


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block's length and digest."""
    _check_size(fields.get("WARC-Record-ID"), len(block))
    headers = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def recover_records(
    archive: BinaryIO, *, compressed: bool = True
) -> Iterator[Record | CorruptSpan]:
    """Yield the records and corrupt spans of a seekable archive, in order.

    The archive may be uncompressed, a sequence of gzip members, or a mix. After a validation error, scanning resumes at
    the next gzip signature or version line until a valid member or record is found. The skipped bytes are reported as
    a corrupt span. Corruption inside a valid member is reported with that member's byte range. Only one record and a
    few pages of its member are decompressed at a time, so members may be of any size.

    A member truncated by the end of the archive is also a corrupt span. Its records with verified digests are still
    recovered, with an empty byte range at the member's start. A member that fails its checksum yields no records,
    because digests do not cover headers.
    """
    signature = _MEMBER_OR_VERSION_LINE if compressed else _VERSION_LINE
    recovered_hashes = set()
    size = archive.seek(0, io.SEEK_END)
    position = 0
    corrupt_start = 0
    reason = None
    while position < size:
        try:
            if (
                compressed
                and _read_at(archive, position, len(GZIP_MAGIC)) == GZIP_MAGIC
            ):
                content, stop = _decompress_member(archive, position)
                entries = recover_records(content, compressed=False)
            else:
                record = _parse_record(archive, position, size)
                entries, stop = [record], record.stop
                # Skip duplicates: a truncated member may store its records uncompressed, so the scan finds them again.
                if recovered_hashes and _hash_headers(record) in recovered_hashes:
                    raise CorruptRecordError("truncated gzip member")
            if stop is None:
                for record in filter(_has_verified_digest, entries):
                    yield from _iter_corrupt_spans(
                        archive, corrupt_start, position, reason
                    )
                    yield record._replace(start=position, stop=position)
                    corrupt_start, reason = position, None
                    recovered_hashes.add(_hash_headers(record))
                raise CorruptRecordError("truncated gzip member")
        except CorruptRecordError as error:
            reason = reason or str(error)
            position = _find_signature(
                archive, signature, position + 1, min(size, position + MAX_GAP_BYTES)
            )
            if position - corrupt_start >= MAX_GAP_BYTES:
                yield from _iter_corrupt_spans(archive, corrupt_start, position, reason)
                corrupt_start = position
            continue
        yield from _iter_corrupt_spans(archive, corrupt_start, position, reason)
        for entry in entries:
            yield entry._replace(start=position, stop=stop)
        position, corrupt_start, reason = stop, stop, None
    yield from _iter_corrupt_spans(archive, corrupt_start, size, reason)


def _has_verified_digest(entry: Record | CorruptSpan) -> bool:
    return (
        isinstance(entry, Record)
        and _split_digest(entry.fields.get("warc-block-digest", ""))[0]
        in DIGEST_ALGORITHMS
    )


def _hash_headers(record: Record) -> int:
    return hash(tuple(record.fields.items()))


def _check_size(record_id: str | None, length: int) -> None:
    if length > MAX_RECORD_BYTES:
        raise OversizedRecordError(
            f"record {record_id} has {length} bytes, and the limit is {MAX_RECORD_BYTES}"
        )


def _read_at(archive: BinaryIO, start: int, n_bytes: int) -> bytes:
    archive.seek(start)
    return archive.read(n_bytes)


def _find_signature(
    archive: BinaryIO, signature: re.Pattern, start: int, size: int
) -> int:
    for position in range(start, size, READ_CHUNK_BYTES):
        match = signature.search(
            _read_at(archive, position, READ_CHUNK_BYTES + MAX_SIGNATURE_BYTES)
        )
        if match:
            return position + match.start()
    return size


def _iter_corrupt_spans(
    archive: BinaryIO, start: int, stop: int, reason: str
) -> Iterator[CorruptSpan]:
    for position in range(start, stop, MAX_GAP_BYTES):
        content = _read_at(archive, position, min(MAX_GAP_BYTES, stop - position))
        yield CorruptSpan(position, position + len(content), reason, content)


def _decompress_member(archive: BinaryIO, start: int) -> tuple[BinaryIO, int | None]:
    """Return the content and end offset of the gzip member at ``start``. zlib verifies its checksum and length.

    Both are stored in the trailer, so a multi-page member is decompressed twice: once to verify it and again as it is
    read. If the member is truncated, return the partial content and an end offset of None.
    """
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    page, stop = _decompress_page(archive, start, decompressor)
    size = len(page)
    while not decompressor.eof and len(page) == PAGE_BYTES:
        page, stop = _decompress_page(archive, stop, decompressor)
        size += len(page)
    content = (
        io.BytesIO(page)
        if size == len(page)
        else io.BufferedReader(_SeekableGzipMember(archive, start, size))
    )
    return content, stop if decompressor.eof else None


def _decompress_page(
    archive: BinaryIO, start: int, decompressor: "zlib._Decompress"
) -> tuple[bytes, int]:
    """Resume decompression at archive offset ``start`` and return the next page and the new offset."""
    page = io.BytesIO()
    archive.seek(start)
    while not decompressor.eof and page.tell() < PAGE_BYTES:
        chunk = archive.read(READ_CHUNK_BYTES)
        try:
            n_decompressed = page.write(
                decompressor.decompress(chunk, PAGE_BYTES - page.tell())
            )
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if not chunk and not n_decompressed:
            break
    return page.getvalue(), archive.tell() - len(
        decompressor.unused_data if decompressor.eof else decompressor.unconsumed_tail
    )


class _SeekableGzipMember(io.RawIOBase):
    """A seekable view of a gzip member's content. Pages are decompressed from the nearest preceding checkpoint."""

    def __init__(self, archive: BinaryIO, start: int, size: int) -> None:
        self._archive = archive
        self._start = start
        self._size = size
        self._position = 0
        self._bookmarks, self._pages = {}, {}

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        page_number, offset = divmod(self._position, PAGE_BYTES)
        _remember(
            self._pages,
            page_number,
            self._pages.get(page_number) or self._page(page_number),
            limit=3,
        )
        chunk = self._pages[page_number][offset : offset + len(buffer)]
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)

    def _page(self, number: int) -> bytes:
        start_page = max(
            (checkpoint for checkpoint in self._bookmarks if checkpoint <= number),
            default=0,
        )
        position, saved_decompressor = self._bookmarks.get(start_page) or (
            self._start,
            zlib.decompressobj(GZIP_FORMAT),
        )
        _remember(
            self._bookmarks, start_page, (position, saved_decompressor), MAX_BOOKMARKS
        )
        decompressor = saved_decompressor.copy()
        for current_page in range(start_page, number + 1):
            page, position = _decompress_page(self._archive, position, decompressor)
            if current_page + 1 >= number:
                _remember(
                    self._bookmarks,
                    current_page + 1,
                    (position, decompressor.copy()),
                    MAX_BOOKMARKS,
                )
        return page


def _remember(lru_cache: dict, key: int, value: object, limit: int) -> None:
    lru_cache.pop(key, None)
    lru_cache[key] = value
    if len(lru_cache) > limit:
        del lru_cache[next(iter(lru_cache))]


def _parse_record(archive: BinaryIO, start: int, size: int) -> Record:
    archive.seek(start)
    if not _VERSION_LINE.fullmatch(archive.readline(MAX_SIGNATURE_BYTES)):
        raise CorruptRecordError("no version line")
    fields = _parse_fields(archive)
    if not all(name in fields for name in REQUIRED_FIELDS) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("missing or invalid required field")

    block_start = archive.tell()
    length = int(fields["content-length"])
    stop = block_start + length + len(BLANK_LINE)
    if (
        stop > size
        or _read_at(archive, block_start + length, len(BLANK_LINE)) != BLANK_LINE
    ):
        raise CorruptRecordError("block does not end at its stated length")
    _check_size(fields["warc-record-id"], length)
    block = _read_at(archive, block_start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("block digest mismatch")
    return Record(start, stop, fields, block)


def _parse_fields(archive: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line. A line starting with whitespace continues the previous field."""
    fields, name = {}, None
    while (line := archive.readline(MAX_RECORD_BYTES)) != b"\r\n":
        match = _FIELD.fullmatch(line)
        if not match or not (match[1] or name):
            raise CorruptRecordError("malformed header")
        name = match[1].decode().lower() if match[1] else name
        # Reject duplicate required fields, or a truncated header and the next record's header would parse as one.
        if match[1] and name in fields and name in REQUIRED_FIELDS:
            raise CorruptRecordError("malformed header")
        value = match[2].strip().decode(errors="replace")
        fields[name] = f"{fields[name]} {value}" if name in fields else value
    return fields


def _split_digest(digest_header: str) -> tuple[str, str]:
    return digest_header.lower().replace("-", "").partition(":")[::2]


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Check ``block`` against a hex or base32 digest. A missing digest or an unknown algorithm always passes."""
    algorithm, expected = _split_digest(digest_header)
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
