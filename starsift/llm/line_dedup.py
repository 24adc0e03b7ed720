"""Line-level deduplication: remove boilerplate that many documents share, such as menus, footers and notices.

Most lines occur only once, so counting all of them exactly would be wasteful. Line hashes are instead prefiltered with
two Bloom filters: a hash already in the seen-once filter is added to the seen-twice filter. Only lines that match the
second filter are shuffled, to count them exactly and pick their first occurrence. False positives cost time but do not
affect the result.

The filters are sharded, and the shard count grows with the corpus to keep the false positive rate constant. If the
seen-twice filter and the confirmed keys fit within fixed size limits, they are broadcast and no text is shuffled.
Otherwise, blocks of texts probe the shards with a distributed lookup and are joined with the lines to remove.
"""

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from starsift.functions.expressions import named_exprs
from starsift.llm.arrays import (
    CHUNK_BYTES,
    to_bytes_array,
    counts_to_offsets,
    pack_by_shard,
    hash_strings,
    positions_within_runs,
    shard_of,
    iter_text_chunks,
    get_text_array,
    unpack_arrays,
)
from starsift.llm.blocks import (
    RESPONSES_SCHEMA,
    ShardedLookup,
    build_responses,
    assign_blocks,
)
from starsift.llm.bloom import BloomFilter
from starsift.llm.rows import ROW_KEY, wrap_rows_with_key, select_keyed_texts, store
from starsift.operators.joins import lookup_join
from starsift.sources.scratch import release

MIN_DOCUMENTS = 10

LINES_PER_SHARD = 500_000
FILTER_BITS_PER_LINE = 16
MAX_FILTER_FILL = 0.3
MAX_FILTER_BYTES = 128 * 2**20

DIGEST_BYTES = 32
MAX_BROADCAST_KEYS = 2_000_000

CANDIDATES_SCHEMA = "doc_id bigint, text_hash bigint, digest binary, line_hash bigint, numbers array<int>"


def dedup_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    *,
    keep_first: bool = False,
    lines_per_shard: int = LINES_PER_SHARD,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Remove common lines from the ``text`` of every row in ``docs``, and add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z
    lowercased; keys are compared by SHA-256. Blank lines are always kept.

    A null or empty text counts as one blank line and is left unchanged. Each row counts as a document, even if it is a
    duplicate or has a null ``doc_id``, and counts only once per key. Existing ``n_lines`` and ``n_dropped`` columns are
    replaced; all others pass through. Empty input gives empty output. Very long texts are processed whole, so a task
    needs roughly ten times the text's size in memory.

    Args:
        min_documents: lines whose key appears in at least this many documents are removed from all of them.
        keep_first: keep each key's first occurrence in the document with the smallest id, nulls last. Rows with the
            same id and text get the same result.
        lines_per_shard: approximate number of lines per Bloom filter shard, so that no task builds a whole filter.
        max_filter_bytes: maximum size of the seen-twice filter to broadcast. Larger filters use a distributed lookup.
        max_broadcast_keys: maximum number of confirmed keys to broadcast, at 40 bytes each. Ignored if ``keep_first``.
    """
    _check_threshold(min_documents)
    candidates = find_duplicate_candidates(docs, lines_per_shard, max_filter_bytes)
    rows = wrap_rows_with_key(docs, replacing=("n_lines", "n_dropped"))
    marked = _mark_common_lines(
        rows, candidates, min_documents, keep_first, max_broadcast_keys
    )
    return _remove_marked_lines(marked).select("row.*", "n_lines", "n_dropped")


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove common lines like ``dedup_lines``, but return only the columns of ``docs``."""
    _check_threshold(min_documents)
    marked = _mark_common_lines(
        wrap_rows_with_key(docs),
        find_duplicate_candidates(docs),
        min_documents,
        False,
        MAX_BROADCAST_KEYS,
    )
    return _remove_marked_lines(marked).select("row.*")


def find_duplicate_candidates(
    docs: DataFrame,
    lines_per_shard: int = LINES_PER_SHARD,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return a materialized table of the ``digest`` and line ``numbers`` for each document and candidate key."""
    texts = select_keyed_texts(docs)
    twice_seen, n_shards = _build_duplicate_filter(
        texts.select("text"), lines_per_shard
    )
    can_broadcast = (
        twice_seen.selectExpr("sum(length(words))").first()[0] or 0
    ) <= max_filter_bytes
    candidates = (_probe_broadcast if can_broadcast else _probe_distributed)(
        texts, twice_seen, n_shards
    )
    release(twice_seen)
    return candidates


def _probe_broadcast(
    texts: DataFrame, twice_seen: DataFrame, n_shards: int
) -> DataFrame:
    bytes_by_shard = dict(twice_seen.collect())
    words = [
        np.frombuffer(bytes_by_shard.get(shard, bytes(8)), np.uint64)
        for shard in range(n_shards)
    ]
    broadcast_words = texts.sparkSession.sparkContext.broadcast(words)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter = BloomFilter(broadcast_words.value)
        for rows in iter_text_chunks(batches):
            yield from _extract_candidates(
                rows, bloom_filter.might_contain
            ).to_batches()

    candidates = store(texts.mapInArrow(probe, CANDIDATES_SCHEMA))
    broadcast_words.unpersist()
    return candidates


def _probe_distributed(
    texts: DataFrame, twice_seen: DataFrame, n_shards: int
) -> DataFrame:
    """Probe the sharded filter. Each block requests each distinct hash once, so frequent lines do not cause skew."""
    blocks, _ = assign_blocks(texts, CHUNK_BYTES)
    lookup = ShardedLookup(
        n_shards,
        lambda hashes: shard_of(hashes, n_shards),
        np.uint64,
        bool,
        counted=False,
    )

    def probe(shard_requests: pa.Table, filter_shard: pa.Table) -> pa.Table:
        bloom_filter = BloomFilter([unpack_arrays(filter_shard["words"], np.uint64)])
        return build_responses(
            shard_requests,
            np.uint64,
            bloom_filter.might_contain(
                unpack_arrays(shard_requests["keys"], np.uint64)
            ),
        )

    def handle_requests(requests: DataFrame) -> DataFrame:
        return (
            requests.groupBy("shard")
            .cogroup(twice_seen.groupBy("shard"))
            .applyInArrow(probe, RESPONSES_SCHEMA)
        )

    responses = lookup.ask(
        blocks, lambda rows: hash_strings(_extract_line_keys(rows)[0]), handle_requests
    )
    candidates = store(
        lookup.finish(blocks, responses, _extract_candidates, CANDIDATES_SCHEMA)
    )
    release(blocks)
    return candidates


def _check_threshold(min_documents: int) -> None:
    if min_documents < 2:
        raise ValueError("a line repeats only if it is found in at least 2 documents")


def _mark_common_lines(
    rows: DataFrame,
    candidates: DataFrame,
    min_documents: int,
    keep_first: bool,
    max_broadcast_keys: int,
) -> DataFrame:
    """Return each ``row`` with its ``dropped`` line numbers, or null if there are none. Releases ``candidates``."""
    doc_sort_key = "named_struct('no_id', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', text_hash)"
    first_doc_aggs = (
        named_exprs(first_holder=f"min({doc_sort_key})") if keep_first else []
    )
    counts = candidates.groupBy("digest", "line_hash").agg(
        *named_exprs(n_documents="count(*)"), *first_doc_aggs
    )
    common_keys = store(counts.filter(f"n_documents >= {min_documents}"))
    if not keep_first and common_keys.count() <= max_broadcast_keys:
        keys = common_keys.toArrow()
        sorted_keys = np.sort(keys["line_hash"].to_numpy()), np.sort(
            unpack_arrays(keys["digest"], f"S{DIGEST_BYTES}")
        )
        release(candidates, common_keys)
        broadcast_keys = rows.sparkSession.sparkContext.broadcast(sorted_keys)
        find_lines = arrow_udf(
            lambda texts: _find_matching_lines(texts, *broadcast_keys.value),
            "array<int>",
        )
        return rows.select("row", find_lines("row.text").alias("dropped"))

    lines_to_drop = lookup_join(
        candidates, common_keys.drop("line_hash"), "digest", "inner"
    )
    if keep_first:
        skip_first_sql = f"IF({doc_sort_key} <=> first_holder, slice(numbers, 2, size(numbers)), numbers)"
        lines_to_drop = lines_to_drop.withColumn("numbers", expr(skip_first_sql))
    row_aggs = named_exprs(
        dropped="flatten(collect_set(numbers))",
        n="count(*) DIV size(collect_set(numbers))",
    )
    drops_by_row = store(lines_to_drop.groupBy(*ROW_KEY).agg(*row_aggs))
    release(candidates, common_keys)
    return lookup_join(
        rows, drops_by_row.drop("n"), ROW_KEY, null_safe=True, key_counts=drops_by_row
    )


def _remove_marked_lines(marked: DataFrame) -> DataFrame:
    with_lines = marked.select(
        "row", "dropped", *named_exprs(lines=r"split(coalesce(row.text, ''), '\n')")
    )
    cleaned_text_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\n')"
    return with_lines.select(
        col("row")
        .withField("text", expr(f"IF(dropped IS NULL, row.text, {cleaned_text_sql})"))
        .alias("row"),
        *named_exprs(
            n_lines="bigint(size(lines))",
            n_dropped="bigint(coalesce(array_size(dropped), 0))",
        ),
    )


def _build_duplicate_filter(
    texts: DataFrame, lines_per_shard: int
) -> tuple[DataFrame, int]:
    """Build the seen-twice filter. Return a materialized table of ``words`` per ``shard``, and the shard count.

    Tasks send updates to each shard as packed hashes, which shuffles far less data than a full filter per task.
    """
    line_hashes = store(texts.mapInArrow(_hash_lines, "hashes array<bigint>"))
    n_lines = line_hashes.selectExpr("coalesce(sum(size(hashes)), 0)").first()[0]
    n_shards = math.ceil(n_lines / lines_per_shard) or 1

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.sort(batch["hashes"].flatten().to_numpy().view(np.uint64))
            yield from pack_by_shard(
                shard_of(hashes, n_shards), hashes=hashes
            ).to_batches()

    def build_shard(shard_updates: pa.Table) -> pa.Table:
        hashes = unpack_arrays(shard_updates["hashes"], np.uint64)
        once_filter, twice_filter = (
            BloomFilter.empty(FILTER_BITS_PER_LINE * len(hashes)) for _ in range(2)
        )
        for chunk in np.array_split(hashes, 16):
            keys, counts = np.unique(chunk, return_counts=True)
            twice_filter.add(keys[(counts > 1) | once_filter.might_contain(keys)])
            once_filter.add(keys)
        return pa.table(
            {
                "shard": shard_updates["shard"][:1],
                "words": [twice_filter.folded(MAX_FILTER_FILL).tobytes()],
            }
        )

    updates = line_hashes.mapInArrow(partition_hashes, "shard int, hashes binary")
    filter_shards = store(
        updates.groupBy("shard").applyInArrow(build_shard, "shard int, words binary")
    )
    release(line_hashes)
    return filter_shards, n_shards


def _extract_line_keys(rows: pa.Table) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the key, row index and line number of every non-blank line."""
    lines = pc.split_pattern(get_text_array(rows), "\n")
    counts = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    non_blank = pc.binary_length(keys).to_numpy() > 0
    return (
        keys.filter(non_blank),
        np.repeat(np.arange(len(counts)), counts)[non_blank],
        positions_within_runs(counts)[non_blank],
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield line key hashes, up to 256 per row. Keep at most two copies per chunk, as the filters only count to two."""
    for rows in iter_text_chunks(batches):
        hashes, counts = np.unique(
            hash_strings(_extract_line_keys(rows)[0]), return_counts=True
        )
        hashes = np.repeat(hashes, np.minimum(counts, 2)).view(np.int64)
        offsets = np.append(np.arange(0, len(hashes), 256), len(hashes))
        yield pa.record_batch({"hashes": pa.ListArray.from_arrays(offsets, hashes)})


def _extract_candidates(
    rows: pa.Table, seen_twice: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    keys, row_indices, line_numbers = _extract_line_keys(rows)
    is_candidate = seen_twice(hash_strings(keys))
    encoded = keys.filter(is_candidate).dictionary_encode()
    digests = pa.array(_digests(encoded.dictionary), pa.binary())
    hashes = hash_strings(encoded.dictionary)
    lines = pa.table(
        {
            "owner": row_indices[is_candidate],
            "key": encoded.indices,
            "n": line_numbers[is_candidate].astype(np.int32),
        }
    )
    grouped = lines.group_by(["owner", "key"], use_threads=False).aggregate(
        [("n", "list")]
    )
    candidates = (
        rows.select(ROW_KEY)
        .take(grouped["owner"])
        .append_column("digest", digests.take(grouped["key"]))
    )
    candidates = candidates.append_column(
        "line_hash", pc.take(hashes.view(np.int64), grouped["key"])
    )
    return candidates.append_column("numbers", grouped["n_list"])


def _find_matching_lines(
    texts: pa.Array, hashes: np.ndarray, digests: np.ndarray
) -> pa.Array:
    """Return, for each text, the numbers of the lines whose key digest is in ``digests``, or null if there are none.

    SHA-256 is only computed for keys whose hash is in ``hashes``. Both arrays must be sorted.
    """
    results = [pa.array([], pa.list_(pa.int32()))]
    for rows in iter_text_chunks([pa.record_batch({"text": texts})]):
        keys, row_indices, line_numbers = _extract_line_keys(rows)
        candidates = np.flatnonzero(
            _isin_sorted(hash_strings(keys).view(np.int64), hashes)
        )
        matches = candidates[
            _isin_sorted(
                np.array(_digests(keys.take(candidates)), digests.dtype), digests
            )
        ]
        counts = np.bincount(row_indices[matches], minlength=rows.num_rows)
        line_numbers = line_numbers[matches].astype(np.int32)
        results.append(
            pa.ListArray.from_arrays(
                counts_to_offsets(counts), line_numbers, mask=pa.array(counts == 0)
            )
        )
    return pa.concat_arrays(results)


def _isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered.searchsorted(values) < ordered.searchsorted(values, "right")


def _digests(keys: pa.StringArray) -> list[bytes]:
    return [hashlib.sha256(key).digest() for key in to_bytes_array(keys)]
