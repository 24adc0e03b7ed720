"""Sharded lookup of corpus-wide token counts for blocks of documents, without exploding to one row per token.

Each block deduplicates its keys, packs them into one request row per shard of the key space, and receives responses in
the same order. This avoids skew: a hot key that makes up a third of the corpus costs one entry per block, like any
other key.

With a very large number of shards, requests would be nearly empty and each shard's fan-in would be too high, so keys
are routed in two hops. A relay merges the requests from a group of blocks for a range of shards, queries those shards
as if it were a block, and routes the responses back. This reduces each task's fan-in and fan-out to about the square
root of the shard count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from starsift.functions.expressions import named_exprs
from starsift.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    counts_to_offsets,
    pack_by_shard,
    pack_arrays,
    factorize_keys,
    release_arrow_memory,
    unpack_arrays,
)
from starsift.llm.rows import store

REQUESTS_SCHEMA = "shard int, keys binary, counts binary, block int"
RESPONSES_SCHEMA = "block int, shard int, answers binary"

MAX_DIRECT_SHARDS = 16_384

# To keep all cores busy, a small corpus is split into up to this many times more blocks than its size requires.
MAX_REFINEMENT = 16

_ROW_SIZE_SQL = f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L"


def count_blocks(texts: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return the number of blocks of up to roughly ``block_bytes`` needed for ``text``, and its total size in bytes."""
    n_bytes = texts.selectExpr(f"sum({_ROW_SIZE_SQL})").first()[0] or 1
    return _compute_block_count(texts, n_bytes, block_bytes), n_bytes


def assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``block`` column that is stable across passes and retries, and return the result with the block count.

    Blocks are assigned by hashing id and text. If the duplicates of one row would overflow a block, rows are assigned
    by position instead, and the result is materialized to keep the assignment stable.
    """
    duplicate_counts = texts.groupBy(xxhash64("doc_id", "text")).agg(
        *named_exprs(n="count(*)", size=f"max({_ROW_SIZE_SQL})")
    )
    n_bytes, max_duplicate_bytes = duplicate_counts.selectExpr(
        "coalesce(sum(n * size), 1)", "max((n - 1) * size)"
    ).first()
    n_blocks = _compute_block_count(texts, n_bytes, block_bytes)
    is_skewed = (max_duplicate_bytes or 0) > block_bytes
    hash_key_sql = "monotonically_increasing_id()" if is_skewed else "doc_id, text"
    blocks = texts.withColumn(
        "block", expr(f"int(pmod(xxhash64({hash_key_sql}), {n_blocks}))")
    )
    return store(blocks) if is_skewed else blocks, n_blocks


def _compute_block_count(texts: DataFrame, n_bytes: int, block_bytes: int) -> int:
    target_parallelism = min(
        2 * texts.sparkSession.sparkContext.defaultParallelism,
        MAX_REFINEMENT * n_bytes // block_bytes,
    )
    return max(math.ceil(n_bytes / block_bytes), target_parallelism)


def compute_relay_fanout(n_shards: int) -> int:
    """Return the number of shards, and of blocks, that each relay handles. A value of 1 means no relays are used."""
    return math.isqrt(n_shards) + 1 if n_shards > MAX_DIRECT_SHARDS else 1


@dataclass(frozen=True)
class ShardedLookup:
    """A distributed lookup over a sharded 64-bit key space.

    Attributes:
        shard_of: maps each key to its shard. Must be monotonically non-decreasing in the key.
        key_type: the unsigned type that holds enough low bits to identify a key within its shard.
        counted: whether requests include each key's count within the block, capped at the uint16 maximum.
    """

    n_shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]
    key_type: type
    answer_type: type
    counted: bool

    def ask(
        self,
        blocks: DataFrame,
        key_fn: Callable[[pa.Table], np.ndarray],
        lookup_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Look up every block's keys. ``lookup_fn`` maps each shard's requests to rows from ``build_responses``."""
        width = compute_relay_fanout(self.n_shards)

        def build_requests(rows: pa.Table) -> pa.Table:
            return self._questions(
                rows["block"][0], *np.unique(key_fn(rows), return_counts=True), width
            )

        def merge_requests(relay_requests: pa.Table) -> pa.Table:
            keys, inverse = factorize_keys(
                unpack_arrays(relay_requests["keys"], np.uint64)
            )
            counts = np.bincount(
                inverse,
                (
                    unpack_arrays(relay_requests["counts"], np.uint16)
                    if self.counted
                    else None
                ),
            )
            return self._questions(relay_requests["relay"][0], keys, counts, width=1)

        def route_responses(
            relay_requests: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            return build_responses(
                relay_requests,
                np.uint64,
                self._spread(
                    relay_responses, unpack_arrays(relay_requests["keys"], np.uint64)
                ),
            )

        requests = blocks.groupBy("block").applyInArrow(build_requests, REQUESTS_SCHEMA)
        if width == 1:
            return lookup_fn(requests)
        requests_by_relay = requests.withColumn(
            "relay", expr(f"block - block % {width} + shard")
        ).groupBy("relay")
        responses = lookup_fn(
            requests_by_relay.applyInArrow(merge_requests, REQUESTS_SCHEMA)
        )
        return requests_by_relay.cogroup(responses.groupBy("block")).applyInArrow(
            route_responses, RESPONSES_SCHEMA
        )

    def finish(
        self, blocks: DataFrame, responses: DataFrame, process_fn: Callable, schema: str
    ) -> DataFrame:
        """Call ``process_fn`` with each block's rows and a function mapping its full key array to looked-up values."""

        def process_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            result = process_fn(rows, lambda keys: self._spread(block_responses, keys))
            release_arrow_memory()
            return result

        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _questions(
        self, sender_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, width: int
    ) -> pa.Table:
        columns = {
            "keys": keys.astype(self.key_type if width == 1 else np.uint64, copy=False)
        }
        if self.counted:
            columns["counts"] = np.minimum(counts, 2**16 - 1).astype(np.uint16)
        requests = pack_by_shard(self.shard_of(keys) // width, **columns)
        if not self.counted:
            requests = requests.append_column(
                "counts", pa.nulls(requests.num_rows, pa.binary())
            )
        return requests.append_column("block", pa.repeat(sender_id, requests.num_rows))

    def _spread(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        values = unpack_arrays(responses.sort_by("shard")["answers"], self.answer_type)
        return values[factorize_keys(keys)[1]]


def build_responses(requests: pa.Table, key_type: type, values: np.ndarray) -> pa.Table:
    """Pack one value per key in ``requests`` into response rows for the requesting blocks."""
    key_counts = (
        pc.binary_length(requests["keys"]).to_numpy() // np.dtype(key_type).itemsize
    )
    return requests.select(["block", "shard"]).append_column(
        "answers", pack_arrays(values, counts_to_offsets(key_counts))
    )
