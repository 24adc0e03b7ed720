"""Write web pages to deduplicated WARC archives, and read archives that may be corrupt.

I/O goes through Spark's built-in readers and writer, so any storage that Spark supports works and task retries leave no
duplicate output. ``warc_records`` implements the record format and resynchronization to the next valid record.
"""

import io
import logging
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.expressions import named_exprs
from starsift.llm.raw_files import (
    MAX_LOADED_BYTES,
    RawFile,
    open_raw_files,
    read_raw_files,
)
from starsift.llm.rows import store
from starsift.llm.warc_records import (
    BLANK_LINE,
    GZIP_FORMAT,
    CorruptSpan,
    Record,
    format_record,
    recover_records,
)
from starsift.operators.joins import lookup_join
from starsift.session import run_concurrently
from starsift.sources import files
from starsift.sources.scratch import release
from starsift.sources.snapshots import Snapshot, publish

logger = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 100
FILE_BYTES = 64 * 2**20

WRITE_CHUNK_BYTES = 2**20
COMPRESSION_LEVEL = 3

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
GAP_COLUMNS = ("file", "offset", "length", "damage", "payload")

_IS_PAGE = "record_type IN ('response', 'revisit')"


class MissingPagesError(RuntimeError):
    """Raised when the number of pages read from the archives differs from the number written."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    *,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Each record is a separate gzip member whose payload is the UTF-8 HTML, or empty if null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the smallest page id gets the response and the others get revisits.

    Every row produces a record, and duplicates of a response row are also written as responses. Revisits never refer to
    a null id. A null URL is written as empty, and whitespace and control characters in URLs are percent-encoded. Other
    columns are ignored. Empty input produces an empty archive. Pages are never truncated; one over 1 GiB fails the job.
    """
    columns = named_exprs(
        page_id="bigint(page_id)",
        url="make_valid_utf8(url)",
        payload="binary(coalesce(html, ''))",
    )
    hashed_pages = pages.select(*columns).withColumn("digest", sha2("payload", 256))
    digest_groups = hashed_pages.where(
        f"length(payload) >= {min_revisit_bytes}"
    ).groupBy("digest")
    originals = store(
        digest_groups.agg(*named_exprs(original="min(page_id)", n="count(*)"))
        .where("n > 1")
        .drop("n")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunk_bytes = min(WRITE_CHUNK_BYTES, file_bytes)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, batch.num_rows, 256)
        )
        records = (
            _format_page_record(warc_date, **page)
            for batch_slice in slices
            for page in batch_slice.to_pylist()
        )
        members = (
            zlib.compress(record, COMPRESSION_LEVEL, GZIP_FORMAT) for record in records
        )
        for chunk in _portions(
            ((member, len(member)) for member in members), chunk_bytes
        ):
            yield pa.record_batch(
                {"value": [_strip_trailing_zero_byte(b"".join(chunk))]}
            )

    chunks = (
        lookup_join(hashed_pages, originals, "digest")
        .mapInArrow(compress_partition, "value binary")
        .selectExpr("string(value)")
    )
    chunks.write.option("maxRecordsPerFile", file_bytes // chunk_bytes).text(
        output_dir, "none", lineSep="\0"
    )
    release(originals)
    spark = pages.sparkSession
    paths = [f"{output_dir}/{name}" for name in files.list_names(spark, output_dir)]
    stems = [path.removesuffix(".txt") for path in paths if path.endswith(".txt")]
    run_concurrently(
        spark,
        [
            partial(files.rename, spark, f"{stem}.txt", f"{stem}.warc.gz")
            for stem in stems
        ],
    )


def read_archives(
    spark: SparkSession, path: str, max_loaded_bytes: int = MAX_LOADED_BYTES
) -> DataFrame:
    """Read the archives under ``path``, returning one row per valid record and one per corrupt span.

    Every row has ``file``, ``offset`` and ``length``. Records also have ``fields``, ``payload`` and, if present,
    ``http_headers``. Corrupt spans have the failed check in ``damage`` and the quarantined bytes in ``payload``.

    Files up to ``max_loaded_bytes`` are loaded into memory. Larger files must have a file extension and are streamed,
    so a task holds only the current record or compressed member. A valid record over 1 GiB fails the job. Empty files
    and directories produce no rows.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for file, raw_file in open_raw_files(batches)
            for entry in _iter_archive_entries(file, raw_file)
        )
        for chunk in _portions(
            ((entry, len(entry["payload"]) + 1024) for entry in entries),
            4 * WRITE_CHUNK_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(chunk, ENTRY_SCHEMA)

    return read_raw_files(spark, path, max_loaded_bytes).mapInArrow(
        parse_partition, from_arrow_schema(ENTRY_SCHEMA)
    )


def salvage_archives(spark: SparkSession, path: str, output: str) -> Snapshot:
    """Read the archives once, and publish the valid ``records`` and a ``quarantine`` of corrupt spans under ``output``."""
    entries = store(read_archives(spark, path))
    return _publish_with_quarantine(
        entries, output, records=entries.where("damage IS NULL").drop("damage")
    )


def audit_archives(
    spark: SparkSession, path: str, output: str, n_pages: int
) -> Snapshot:
    """Read back the output of ``write_archives``, and publish the ``pages`` and ``quarantine`` tables.

    ``pages`` matches ``extract_page_records`` without the ``html`` column. If its row count differs from ``n_pages``,
    ``MissingPagesError`` is raised after publishing.
    """
    quarantine_columns = [
        *GAP_COLUMNS[:-1],
        *named_exprs(payload="IF(damage IS NULL, NULL, payload)"),
    ]
    entries = store(
        read_archives(spark, path)
        .select(*_page_columns(), *quarantine_columns)
        .drop("html")
    )
    snapshot = _publish_with_quarantine(
        entries, output, pages=entries.where(_IS_PAGE).drop(*GAP_COLUMNS)
    )
    if (n_found := snapshot.table("pages").count()) != n_pages:
        raise MissingPagesError(
            f"{path} holds {n_found} of {n_pages} pages; see {snapshot.location('quarantine')}"
        )
    return snapshot


def extract_page_records(entries: DataFrame) -> DataFrame:
    """Return the records written by ``write_archives``, with ``page_id`` and the size and SHA-256 of the full payload.

    Size and digest are computed for responses and read from the headers for revisits. A revisit's ``refers_to`` holds
    the page id of its response. Corrupt spans are dropped; ``salvage_archives`` and ``audit_archives`` quarantine them.
    """
    return entries.select(*_page_columns()).where(_IS_PAGE)


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from ``extract_page_records``. Revisits with no response get null HTML."""
    records = store(records)
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_responses = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads = store(
        referenced_responses.select("payload_digest", "html").dropDuplicates(
            ["payload_digest"]
        )
    )
    resolved_revisits = lookup_join(revisits.drop("html"), payloads, "payload_digest")
    return responses.unionByName(resolved_revisits).select("page_id", "url", "html")


def _publish_with_quarantine(
    entries: DataFrame, output: str, **tables: DataFrame
) -> Snapshot:
    """Publish ``tables`` along with the corrupt spans in the materialized ``entries``, log any, and release ``entries``."""
    corrupt_spans = entries.where("damage IS NOT NULL").select(*GAP_COLUMNS)
    snapshot = publish(entries.sparkSession, output, **tables, quarantine=corrupt_spans)
    n_spans, n_bytes = corrupt_spans.selectExpr(
        "count(*)", "sum(length(payload))"
    ).first()
    if n_spans:
        logger.warning(
            "quarantined %d bytes in %d gaps: %s",
            n_bytes,
            n_spans,
            snapshot.location("quarantine"),
        )
    release(entries)
    return snapshot


def _page_columns() -> list[Column]:
    is_response = "fields['warc-type'] = 'response'"
    content_length = r"try_cast(regexp_extract(http_headers, r'(?im)^content-length: *(\d+)') AS bigint)"
    return named_exprs(
        page_id=_page_id_sql("warc-record-id"),
        payload_bytes=f"IF({is_response}, length(payload), {content_length})",
        payload_digest=f"IF({is_response}, sha2(payload, 256), substring_index(fields['warc-payload-digest'], ':', -1))",
        record_type="fields['warc-type']",
        refers_to=_page_id_sql("warc-refers-to"),
        url="nullif(fields['warc-target-uri'], '')",
        html=f"IF({is_response}, string(payload), NULL)",
    )


def _page_id_sql(field: str) -> str:
    return f"try_cast(regexp_extract(fields['{field}'], '^<urn:page:(-?[0-9]+):') AS bigint)"


def _format_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest[:16]}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or ""
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Refers-To": f"<urn:page:{original}:{digest[:16]}>",
            "WARC-Profile": REVISIT_PROFILE,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return format_record(
        fields, http_headers + BLANK_LINE + (b"" if is_revisit else payload)
    )


def _strip_trailing_zero_byte(members: bytes) -> bytes:
    """Strip the final zero byte of the last gzip member, which Spark's text writer restores as the line separator.

    That is the most significant byte of the member's uncompressed size, so it is zero below 16 MiB. If it is nonzero,
    an empty member is appended first.
    """
    return (
        members
        if members.endswith(b"\0")
        else members + zlib.compress(b"", wbits=GZIP_FORMAT)
    )[:-1]


def _portions(sized_items: Iterable[tuple[object, int]], limit: int) -> Iterator[list]:
    chunk, chunk_size = [], 0
    for item, size in sized_items:
        chunk.append(item)
        chunk_size += size
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _iter_archive_entries(file: str, raw_file: RawFile) -> Iterator[dict]:
    for item in recover_records(io.BufferedReader(raw_file, 2**16)):
        raw_file.forget(item.start)
        yield _build_entry(file, item)


def _build_entry(file: str, item: Record | CorruptSpan) -> dict:
    location = {"file": file, "offset": item.start, "length": item.stop - item.start}
    if isinstance(item, CorruptSpan):
        return {**location, "damage": item.reason, "payload": item.content}
    if not item.fields.get("content-type", "").startswith("application/http"):
        return {**location, "fields": item.fields, "payload": item.block}
    http_headers, _, payload = item.block.partition(BLANK_LINE)
    return {
        **location,
        "fields": item.fields,
        "http_headers": http_headers.decode("latin-1"),
        "payload": payload,
    }
