"""WARC read, write and recovery tests. All pages, archives and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import warc, warc_records
from starsift.llm.queries import archived_pages
from starsift.llm.raw_files import RawFile
from starsift.llm.warc import (
    extract_page_records,
    read_archives,
    restore_pages,
    salvage_archives,
    write_archives,
)
from starsift.llm.warc_records import (
    READ_CHUNK_BYTES,
    CorruptSpan,
    OversizedRecordError,
    Record,
    format_record,
    recover_records,
)
from starsift.session import settings as session_settings
from starsift.sources.outputs import get_latest_output_path
from starsift.sources.snapshots import open_snapshot
from tests.llm.corpora import make_docs_df, read_rows
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    f"block {i} \x1f\x8b\x08 WARC/1.0\r\n\r\n".encode("latin-1") * i for i in range(8)
]


def record(number):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return format_record(fields, BLOCKS[number])


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    zipped=st.tuples(*[st.booleans()] * 8),
    where=st.floats(0, 1),
    lost=st.integers(0, 400),
    noise=st.binary(),
)
def test_recovery_returns_all_intact_records_and_covers_every_byte(
    zipped, where, lost, noise
):
    parts = [
        gzip.compress(record(i), mtime=0) if compress else record(i)
        for i, compress in enumerate(zipped)
    ]
    archive = b"".join(parts)
    offsets = [0, *accumulate(map(len, parts))]
    start = int(where * len(archive))
    corrupted = archive[:start] + noise + archive[start + lost :]

    entries = list(recover_records(io.BytesIO(corrupted)))
    assert [0, *(entry.stop for entry in entries)] == [
        *(entry.start for entry in entries),
        len(corrupted),
    ]
    assert all(
        span.content == corrupted[span.start : span.stop]
        for span in entries
        if isinstance(span, CorruptSpan)
    )
    intact_blocks = {
        BLOCKS[i]
        for i in range(8)
        if offsets[i + 1] <= start or offsets[i] >= start + lost
    }
    assert (
        intact_blocks
        <= {entry.block for entry in entries if isinstance(entry, Record)}
        <= set(BLOCKS)
    )


@pytest.mark.parametrize(
    "broken, reason",
    [
        (b"?" * (READ_CHUNK_BYTES - 3), "no version line"),
        (record(1)[:60], "malformed header"),
        (
            record(1).replace(b"WARC-Date", b"WARC-Data"),
            "missing or invalid required field",
        ),
        (
            record(1).replace(b"Length: ", b"Length: 9"),
            "block does not end at its stated length",
        ),
        (record(1).replace(b"block", b"black"), "block digest mismatch"),
        (gzip.compress(record(1))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(b"sound member, no record"), "no version line"),
    ],
    ids=range(7),
)
def test_corrupt_span_reports_failure_reason(broken, reason):
    first, span, last = recover_records(io.BytesIO(record(0) + broken + record(2)))
    assert (first.block, span.reason, span.stop - span.start, last.block) == (
        BLOCKS[0],
        reason,
        len(broken),
        BLOCKS[2],
    )


def test_parses_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\nNote: two\r\n\tlines\r\n"
    raw_record = (
        header
        + b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    actual = [
        (entry.fields["note"], entry.block)
        for entry in recover_records(io.BytesIO(gzip.compress(raw_record * 2)))
    ]
    assert actual == [("two lines", b"body")] * 2


def test_size_limit_raises_per_record_not_per_gzip_member(monkeypatch):
    member = gzip.compress(b"".join(map(record, range(8))))
    monkeypatch.setattr(warc_records, "MAX_RECORD_BYTES", len(BLOCKS[6]))
    entries = recover_records(io.BytesIO(member))
    assert [next(entries).block for _ in range(7)] == BLOCKS[:7]
    with pytest.raises(OversizedRecordError, match="urn:test:7"):
        next(entries)
    with pytest.raises(OversizedRecordError):
        format_record({}, BLOCKS[7])


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_is_quarantined_and_yields_each_verified_record_once(
    level,
):
    member = gzip.compress(b"".join(map(record, range(8))), level)
    for size in range(20, len(member), 7):
        archive, n_decompressed = b"junk" + member[:size], len(
            zlib.decompressobj(31).decompress(member[:size])
        )
        n_complete = sum(
            end <= n_decompressed
            for end in accumulate(len(record(i)) for i in range(8))
        )
        entries = list(recover_records(io.BytesIO(archive)))
        assert [
            entry.block for entry in entries if isinstance(entry, Record)
        ] == BLOCKS[:n_complete]
        assert (
            b"".join(
                entry.content for entry in entries if isinstance(entry, CorruptSpan)
            )
            == archive
        )


def test_large_file_with_long_corrupt_span_is_read_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_records, "MAX_GAP_BYTES", 50_000)
    archive = (
        (gzip.compress(record(3)) + record(5)) * 2000 + bytes(2_000_000) + record(1)
    )
    raw_file = RawFile(
        (archive[start : start + 999] for start in range(0, len(archive), 999)),
        len(archive),
    )
    entry_stats = [
        (entry.get("damage"), entry["length"], len(raw_file._held))
        for entry in warc._iter_archive_entries("file", raw_file)
    ]
    errors, lengths, buffer_sizes = zip(*entry_stats)
    assert (errors.count(None), sum(lengths)) == (4001, len(archive)) and max(
        buffer_sizes
    ) < 300_000


@pytest.mark.parametrize("page_bytes, n_bookmarks", [(31, 256), (97, 2), (1000, 256)])
def test_paged_gzip_member_read_matches_in_memory_read(
    monkeypatch, page_bytes, n_bookmarks
):
    valid_records = b"".join(map(record, range(8)))
    member = gzip.compress(
        (valid_records + record(3).replace(b"Length: ", b"Length: 90")) * 12
    )
    archive = member + record(2) + member[:-8] + bytes(8) + member + member[:-5]
    expected = list(recover_records(io.BytesIO(archive)))
    assert [entry.block for entry in expected if isinstance(entry, Record)] == [
        *BLOCKS * 12,
        BLOCKS[2],
        *BLOCKS * 24,
    ]
    monkeypatch.setattr(warc_records, "PAGE_BYTES", page_bytes)
    monkeypatch.setattr(warc_records, "MAX_BOOKMARKS", n_bookmarks)
    assert list(recover_records(io.BytesIO(archive))) == expected


def test_pages_round_trip_through_standard_gzip_files(spark, tmp_path):
    body = "<p>ünï\x00\r\n\r\n</p>" * 10
    pages = [
        (i, f"https://example.org/{i}", body if i % 2 else f"<p>{i}</p>")
        for i in range(40)
    ]
    pages += [
        pages[1],
        (None, "https://example.org/é", body),
        (50, None, "long " * 3_500_000),
        (51, None, ""),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        make_docs_df(spark, [*pages, (52, "a b\r\n", None)], PAGES_SCHEMA),
        str(archive_dir),
        file_bytes=2000,
    )

    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 3
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == len(pages) + 1
    )
    records = extract_page_records(read_archives(spark, str(archive_dir)))
    assert collect_sorted_rows(records.groupBy("record_type", "refers_to").count()) == [
        ("response", None, 25),
        ("revisit", 1, 20),
    ]
    assert Counter(collect_sorted_rows(restore_pages(records))) == Counter(
        [*pages, (52, "a%20b%0D%0A", "")]
    )


def test_corrupt_bytes_are_quarantined_and_later_pages_are_recovered(spark, tmp_path):
    pages = [(i, None, f"<p>{i}</p>") for i in range(10)]
    write_archives(
        make_docs_df(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path / "archives")
    )
    content = bytearray(next((tmp_path / "archives").glob("*.warc.gz")).read_bytes())
    content[100:110] = bytes(10)
    (tmp_path / "badly damaged.warc.gz").write_bytes(content[:-20])

    snapshot = salvage_archives(
        spark, str(tmp_path / "badly damaged.warc.gz"), str(tmp_path / "output")
    )
    first, last = snapshot.table("quarantine").orderBy("offset").collect()
    assert extract_page_records(snapshot.table("records")).count() == 8
    assert (first.offset, first.damage, first.payload) == (
        0,
        "corrupt gzip member",
        content[: first.length],
    )
    assert (last.offset + last.length, last.damage) == (
        len(content) - 20,
        "truncated gzip member",
    )

    in_memory, streamed = (
        read_archives(spark, str(tmp_path / "badly*"), limit).collect()
        for limit in (2**20, 0)
    )
    assert streamed == in_memory and len(in_memory) == 10


def test_streamed_read_matches_in_memory_read_on_hadoop_filesystem(spark, tmp_path):
    archive = b"".join(map(record, range(8))) * 50
    for name, content in {
        "a.warc": archive,
        "b.warc": archive[:-3],
        "c.gz": gzip.compress(archive),
        "d.open": archive,
    }.items():
        (tmp_path / name).write_bytes(content)
    viewfs_conf = {
        "fs.viewfs.mounttable.crawl.link./in": tmp_path.as_uri(),
        "spark.sql.files.maxPartitionBytes": "9000",
    }
    with session_settings(spark, viewfs_conf):
        in_memory, streamed = (
            read_archives(spark, "viewfs://crawl/in", limit).collect()
            for limit in (2**20, 0)
        )
    assert sorted(streamed, key=lambda row: row.file) == sorted(
        in_memory, key=lambda row: row.file
    )
    assert sum(row.damage is None for row in streamed) == 4 * 400 - 1


def test_archived_pages_matches_python_reference(spark, awkward_corpus):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        (page["page_id"], page["html"] or "")
        for page in read_rows(awkward_corpus, "pages")
    ):
        first_id = (
            first_id_by_html.setdefault(html, page_id)
            if len(html.encode()) >= 100
            else page_id
        )
        dedup_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(html.encode()),
                hashlib.sha256(html.encode()).hexdigest(),
                *dedup_fields,
            )
        )
    assert collect_sorted_rows(archived_pages(spark, awkward_corpus)) == expected


def test_archived_pages_publishes_quarantine_and_raises_on_missing_pages(
    spark, monkeypatch, awkward_corpus
):
    def write_corrupt_archive(pages, output_dir):
        write_archives(pages, f"{output_dir}-sound")
        content = max(
            (
                file.read_bytes()
                for file in Path(f"{output_dir}-sound").glob("*.warc.gz")
            ),
            key=len,
        )
        Path(output_dir).mkdir()
        Path(output_dir, "damaged.warc.gz").write_bytes(
            content[:100] + bytes(10) + content[110:]
        )

    monkeypatch.setattr(warc, "write_archives", write_corrupt_archive)
    with pytest.raises(warc.MissingPagesError, match="9 of 10 pages"):
        archived_pages(spark, awkward_corpus)
    quarantine = open_snapshot(
        spark, get_latest_output_path(spark, "page-archive-audit")
    ).table("quarantine")
    assert collect_sorted_rows(quarantine.select("offset", "damage")) == [
        (0, "corrupt gzip member")
    ]
