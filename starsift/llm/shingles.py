"""Build the shingle set of each document, ordered by ascending document frequency."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starsift.llm.arrays import (
    counts_to_offsets,
    hash_words,
    positions_within_runs,
    factorize_keys,
    run_start_mask,
    mix_hashes,
    shard_of,
    sum_runs,
    unpack_arrays,
)
from starsift.llm.blocks import (
    RESPONSES_SCHEMA,
    ShardedLookup,
    build_responses,
    assign_blocks,
)
from starsift.llm.rows import ROW_KEY, select_keyed_texts

N_ANCHORS = 8

SETS_SCHEMA = """doc_id bigint, text_hash bigint, size bigint, fingerprint binary,
    shingles array<bigint>, anchors array<bigint>, oddness double"""


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return the ``size`` of each row's shingle set and, for non-empty sets, a 128-bit ``fingerprint``.

    A set can only reach ``threshold_pct`` similarity if at least that percentage of its shingles occurs in other rows.
    The remaining columns are populated only for such sets, and only for the first of any duplicate sets in a block:

    - ``shingles``: the shingles shared with other rows, in a consistent global order with the rarest first.
    - ``anchors``: the smallest hashes among its shingles of typical frequency. Near-duplicates usually share the first.
    - ``oddness``: the fraction of its shingles that are rarer than typical. It is lowest for the original document.
    """
    blocks, n_shards = assign_blocks(select_keyed_texts(docs), block_bytes)
    lookup = ShardedLookup(
        n_shards, lambda keys: keys >> np.uint64(32), np.uint32, np.int8, counted=True
    )

    def handle_requests(requests: DataFrame) -> DataFrame:
        return requests.groupBy("shard").applyInArrow(
            _compute_frequency_levels, RESPONSES_SCHEMA
        )

    def build_sets(
        rows: pa.Table, get_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        shingles, sizes = compute_shingle_sets(rows, width)
        return _build_set_table(
            rows,
            shingles.view(np.int64),
            get_levels(_compute_count_keys(shingles, n_shards)),
            sizes,
            threshold_pct,
        )

    levels = lookup.ask(
        blocks,
        lambda rows: _compute_count_keys(
            compute_shingle_sets(rows, width)[0], n_shards
        ),
        handle_requests,
    )
    return lookup.finish(blocks, levels, build_sets, SETS_SCHEMA)


def compute_shingle_sets(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, along with the count per text."""
    word_hashes, n_words = hash_words(rows)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    # Zero-pad each text so that one with fewer than ``width`` words still produces a single shingle.
    padded = np.insert(
        word_hashes, np.repeat(counts_to_offsets(n_words)[1:], width - 1), 0
    )
    window_hashes = padded
    for shift in range(1, width):
        window_hashes = mix_hashes(window_hashes[:-1]) + padded[shift:]
    starts = np.repeat(
        counts_to_offsets(n_words + width - 1)[:-1], n_shingles
    ) + positions_within_runs(n_shingles)
    shingles = mix_hashes(window_hashes[starts])

    offsets = counts_to_offsets(n_shingles)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][n_shingles > 0]] = True
    return shingles[distinct_mask], sum_runs(distinct_mask, n_shingles)


def _compute_count_keys(shingles: np.ndarray, n_shards: int) -> np.ndarray:
    """Key each shingle by its shard and low 32 hash bits. Collisions only inflate counts, so no match is missed."""
    return shard_of(shingles, n_shards).astype(np.uint64) << np.uint64(
        32
    ) | shingles & np.uint64(2**32 - 1)


def _compute_frequency_levels(cells: pa.Table) -> pa.Table:
    """Return ``ceil(log2(count))`` for each requested key. Level 0 means the key occurs in only one row."""
    inverse = factorize_keys(unpack_arrays(cells["keys"], np.uint32))[1]
    totals = np.bincount(inverse, unpack_arrays(cells["counts"], np.uint16))
    return build_responses(
        cells, np.uint32, np.ceil(np.log2(totals)).astype(np.int8)[inverse]
    )


def _build_set_table(
    rows: pa.Table,
    shingles: np.ndarray,
    levels: np.ndarray,
    sizes: np.ndarray,
    threshold_pct: int,
) -> pa.Table:
    min_overlap = -(-threshold_pct * sizes // 100)
    is_candidate = sum_runs(levels > 0, sizes) >= min_overlap
    fingerprints, shared_shingles, anchors, rare_fractions = (
        [None] * len(sizes) for _ in range(4)
    )
    offsets = counts_to_offsets(sizes)
    seen_fingerprints = set()
    for row in np.flatnonzero(sizes):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        row_levels = levels[offsets[row] : offsets[row + 1]]
        fingerprints[row] = xxhash.xxh3_128_digest(row_shingles)
        if is_candidate[row] and fingerprints[row] not in seen_fingerprints:
            seen_fingerprints.add(fingerprints[row])
            order = np.argsort(row_levels, kind="stable")
            typical_level = row_levels[order[-min_overlap[row]]]
            is_rare = row_levels < max(typical_level - 1, 1)
            shared_shingles[row] = row_shingles[order][row_levels[order] > 0]
            anchors[row] = row_shingles[~is_rare & (row_levels <= typical_level + 1)][
                :N_ANCHORS
            ]
            rare_fractions[row] = is_rare.mean()
    hash_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            **{name: rows[name] for name in ROW_KEY},
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shingles": pa.array(shared_shingles, hash_list_type),
            "anchors": pa.array(anchors, hash_list_type),
            "oddness": pa.array(rare_fractions, pa.float64()),
        }
    )
