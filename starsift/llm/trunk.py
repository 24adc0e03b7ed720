"""Fit the trunk of a suffix tree: the frequent contexts that precede too many tokens for a single task to process.

There are few such contexts, so every task holds a copy. Their next-token counts grow with the corpus, so they are kept
in a table sharded by a hash of context and token. This prevents skew from frequent words and frequent contexts.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from starsift.functions.expressions import double, named_exprs
from starsift.llm.arrays import (
    pack_by_shard,
    lookup_indices,
    factorize_keys,
    shard_of,
    unpack_arrays,
)
from starsift.llm.blocks import (
    RESPONSES_SCHEMA,
    ShardedLookup,
    build_responses,
    count_blocks,
    compute_relay_fanout,
)
from starsift.llm.contexts import (
    ROOT_CONTEXT_HASH,
    Contexts,
    ContextLevel,
    Smoothing,
    TokenBatch,
    iter_contexts,
    split_by_level,
    read_tokens,
    compute_node_totals,
)
from starsift.llm.rows import select_texts_with_row_id, store
from starsift.sources.scratch import release

# These limits bound driver and per-task state regardless of corpus size. Beyond them, shards grow instead.
MAX_TRUNK_NODES = 2**20
MAX_SHARDS = 2**20

# A context that would fill this fraction of a shard belongs in the trunk.
MAX_BRANCH_SHARE = 0.25

# Partitioning relies on an estimated token count, and on a sample sized to hit each frequent item about this many times.
BYTES_PER_TOKEN = 6
MIN_EXPECTED_SAMPLES = 32

TOTAL_COLUMNS = ("n_tokens", "n_kinds", "n_once", "n_twice")
ENTRIES_PER_ROW = 256
ENTRY_TYPES = {"keys": np.uint64, "nodes": np.int32, "counts": np.int64}
COUNTS_SCHEMA = "shard int, keys binary, nodes binary, counts binary"

_LOW_BITS_MASK = 2**20 - 1

DivergenceTest = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """Texts from ``select_texts_with_row_id`` with a ``learns`` training flag, and the shard count their tokens need."""

    texts: DataFrame
    max_depth: int
    block_bytes: int
    n_shards: int
    estimated_tokens: float

    @classmethod
    def of(
        cls, docs: DataFrame, train_filter: str, max_depth: int, block_bytes: int
    ) -> "Corpus":
        texts = select_texts_with_row_id(docs, learns=f"(({train_filter}) IS TRUE)")
        n_blocks, n_bytes = count_blocks(texts, block_bytes)
        return cls(
            texts,
            max_depth,
            block_bytes,
            min(n_blocks, MAX_SHARDS),
            n_bytes / BYTES_PER_TOKEN,
        )

    def scan(
        self,
        map_batch: Callable[[TokenBatch], Iterable[pa.RecordBatch]],
        schema: str,
        where: str = "true",
    ) -> DataFrame:
        """Apply ``map_batch`` to each token batch and return the combined output."""
        max_depth = self.max_depth
        block_bytes = self.block_bytes

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokens in read_tokens(batches, max_depth, block_bytes):
                yield from map_batch(tokens)

        return (
            self.texts.filter(where)
            .select("row_id", "learns", "text")
            .mapInArrow(scan_partition, schema)
        )

    def sampling_rate(self, min_fraction: float) -> float:
        """Return the token sampling rate needed to reliably detect items that cover ``min_fraction`` of all tokens."""
        return min(MIN_EXPECTED_SAMPLES / (min_fraction * self.estimated_tokens), 1)


@dataclass(frozen=True)
class NextTokenCounts:
    """Next-token counts for each trunk context, stored as rows of packed entries. Missing keys have a count of 0."""

    rows: DataFrame
    n_shards: int

    def look_up(
        self,
        blocks: DataFrame,
        n_blocks: int,
        get_keys: Callable[[pa.Table], np.ndarray],
        process_block: Callable,
        schema: str,
    ) -> DataFrame:
        """Call ``process_block`` with each block's rows and a function that maps all of the block's keys to their counts."""
        n_shards = self.n_shards
        lookup = ShardedLookup(
            n_shards,
            lambda keys: shard_of(keys, n_shards),
            np.uint64,
            np.int64,
            counted=False,
        )
        # Replicate a small model so that its shards are not overloaded by lookup requests from a much larger corpus.
        n_replicas = math.ceil(n_blocks / (2 * n_shards))
        replicas = self.rows.select(
            "shard",
            "keys",
            "counts",
            *named_exprs(copy=f"explode(sequence(0L, {n_replicas - 1}))"),
        )

        def serve_requests(requests: DataFrame) -> DataFrame:
            grouped_requests = requests.withColumn(
                "copy", expr(f"pmod(xxhash64(block), {n_replicas})")
            ).groupBy("shard", "copy")
            return grouped_requests.cogroup(
                replicas.groupBy("shard", "copy")
            ).applyInArrow(_lookup_counts, RESPONSES_SCHEMA)

        return lookup.finish(
            blocks, lookup.ask(blocks, get_keys, serve_requests), process_block, schema
        )


def fit_trunk(
    corpus: Corpus, min_fraction: float, divergence_test: DivergenceTest
) -> tuple[pa.Table, NextTokenCounts]:
    """Return the contexts that cover roughly ``min_fraction`` of the tokens or more, and their next-token counts.

    The contexts are listed root first, with their totals and ``is_state``. ``divergence_test`` selects the states from
    each node's gain and token count. All counts are computed over the full training set.
    """
    nodes = _find_frequent_contexts(
        corpus, min(min_fraction, MAX_BRANCH_SHARE / corpus.n_shards)
    )
    contexts = Contexts.from_table(nodes)
    next_token_counts = NextTokenCounts(
        _count_next_tokens(corpus, contexts), corpus.n_shards
    )
    for name, values in _totals(next_token_counts, nodes.num_rows).items():
        nodes = nodes.append_column(name, pa.array(values))
    smoothing = estimate_smoothing(nodes)
    is_state = divergence_test(
        _compute_gains(next_token_counts, contexts, smoothing), smoothing.totals
    ) | (contexts.depths == 0)
    return nodes.append_column("is_state", pa.array(is_state)), next_token_counts


def estimate_smoothing(nodes: pa.Table) -> Smoothing:
    return Smoothing.estimate(*(nodes[name].to_numpy() for name in TOTAL_COLUMNS))


def _find_frequent_contexts(corpus: Corpus, min_fraction: float) -> pa.Table:
    """Find frequent contexts by sampling. Any missed by the sample or the node limit are still evaluated in their branch."""
    rate = corpus.sampling_rate(min_fraction)
    schema = "context bigint, parent bigint, depth bigint"
    sampled = corpus.scan(
        lambda tokens: iter_contexts(tokens.windows[tokens.drawn(rate)]), schema
    )
    counts = sampled.groupBy("context", "parent", "depth").agg(
        *named_exprs(n="count(*)")
    )
    frequent = store(
        counts.filter(f"n >= {double(rate * min_fraction * corpus.estimated_tokens)}")
    )
    # A parent is sampled at least as often as its child, so it always sorts first.
    top_contexts = (
        frequent.orderBy(desc("n"), "depth", "context")
        .limit(MAX_TRUNK_NODES)
        .drop("n")
        .toArrow()
    )
    release(frequent)
    root = pa.Table.from_pylist(
        [
            {
                "context": int(ROOT_CONTEXT_HASH),
                "parent": int(ROOT_CONTEXT_HASH),
                "depth": 0,
            }
        ],
        top_contexts.schema,
    )
    return pa.concat_tables([root, top_contexts]).combine_chunks()


def _count_next_tokens(corpus: Corpus, contexts: Contexts) -> DataFrame:
    """Pre-aggregate counts per batch, then merge by shard, adding an intermediate relay stage for very large shard counts."""
    n_shards = corpus.n_shards
    fanout = compute_relay_fanout(corpus.n_shards)

    def partition_entries(
        keys: np.ndarray, nodes: np.ndarray, counts: np.ndarray, shards_per_cell: int
    ) -> pa.Table:
        return pack_by_shard(
            shard_of(keys, n_shards) // shards_per_cell,
            keys=keys,
            nodes=nodes,
            counts=counts,
        )

    def merge_counts(cells: pa.Table) -> tuple[np.ndarray, ...]:
        return _sum_counts_by_key(
            *(unpack_arrays(cells[name], dtype) for name, dtype in ENTRY_TYPES.items())
        )

    def count_batch(tokens: TokenBatch) -> list[pa.RecordBatch]:
        levels = contexts.paths(tokens.windows)
        entries = _sum_counts_by_key(
            contexts.keys(levels, tokens.windows[:, 0]),
            np.concatenate([nodes for _, nodes in levels]),
        )
        return partition_entries(*entries, fanout).to_batches()

    def build_shard(cells: pa.Table) -> pa.Table:
        entries = dict(zip(ENTRY_TYPES, merge_counts(cells)))
        rows = pack_by_shard(
            np.arange(len(entries["keys"])) // ENTRIES_PER_ROW, **entries
        )
        return rows.set_column(0, "shard", pa.repeat(cells["shard"][0], rows.num_rows))

    cells = corpus.scan(count_batch, COUNTS_SCHEMA, where="learns")
    if fanout > 1:
        relay_groups = cells.withColumn("relay", spark_partition_id() % fanout).groupBy(
            "shard", "relay"
        )
        cells = relay_groups.applyInArrow(
            lambda group: partition_entries(*merge_counts(group), 1), COUNTS_SCHEMA
        )
    return store(cells.groupBy("shard").applyInArrow(build_shard, COUNTS_SCHEMA))


def _sum_counts_by_key(
    keys: np.ndarray, nodes: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, with each key's node and total count."""
    distinct_keys, inverse = factorize_keys(keys)
    key_nodes = np.empty(len(distinct_keys), np.int32)
    key_nodes[inverse] = nodes
    return distinct_keys, key_nodes, np.bincount(inverse, counts).astype(np.int64)


def _lookup_counts(cells: pa.Table, entries: pa.Table) -> pa.Table:
    requested_keys = unpack_arrays(cells["keys"], np.uint64)
    keys = unpack_arrays(entries["keys"], np.uint64)
    # Each wave of requests needs few entries. Prefiltering on the low bits drops most others, much faster than hashing.
    is_requested = np.zeros(_LOW_BITS_MASK + 1, bool)
    is_requested[requested_keys.view(np.int64) & _LOW_BITS_MASK] = True
    candidate_indices = np.flatnonzero(
        is_requested[keys.view(np.int64) & _LOW_BITS_MASK]
    )
    counts = np.append(unpack_arrays(entries["counts"], np.int64)[candidate_indices], 0)
    return build_responses(
        cells,
        np.uint64,
        counts[lookup_indices(requested_keys, keys[candidate_indices])],
    )


def _totals(counts: NextTokenCounts, n_nodes: int) -> dict[str, np.ndarray]:
    """Sum ``compute_node_totals`` across all shards for each trunk node."""
    names = list(TOTAL_COLUMNS)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), n_nodes), np.int64)
        for batch in batches:
            sums += compute_node_totals(
                unpack_arrays(batch["nodes"], np.int32),
                unpack_arrays(batch["counts"], np.int64),
                n_nodes,
            )
        yield pa.record_batch([np.arange(n_nodes), *sums], ["node", *names]).filter(
            sums[0] > 0
        )

    partial_sums = counts.rows.select("nodes", "counts").mapInArrow(
        sum_partition, ", ".join(f"{n} bigint" for n in ["node", *names])
    )
    totals = (
        partial_sums.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    return {name: _scatter_to_nodes(totals, name, n_nodes) for name in names}


def _compute_gains(
    counts: NextTokenCounts, contexts: Contexts, smoothing: Smoothing
) -> np.ndarray:
    """Compute each node's leave-one-out log-likelihood gain over its best suffix, in nats."""

    def get_suffix_keys_and_levels(
        entries: pa.Table,
    ) -> tuple[np.ndarray, list[ContextLevel]]:
        nodes = unpack_arrays(entries["nodes"], np.int32)
        levels = contexts.ancestors(nodes)
        return (
            contexts.keys(
                levels,
                contexts.token_of(unpack_arrays(entries["keys"], np.uint64), nodes),
            ),
            levels,
        )

    def compute_partial_gains(
        entries: pa.Table, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        nodes = unpack_arrays(entries["nodes"], np.int32)
        entry_counts = unpack_arrays(entries["counts"], np.int64)
        keys, levels = get_suffix_keys_and_levels(entries)
        suffix_counts = split_by_level(get_counts(keys), levels)
        parent_probs = np.ones(len(nodes))
        parent_probs[levels[0].positions] = smoothing.at_root(
            suffix_counts[0], left_out=1
        )
        suffix_probs = [parent_probs[levels[0].positions]]
        for (positions, suffixes), level_counts in zip(levels[1:], suffix_counts[1:]):
            suffix_probs.append(
                smoothing.below(
                    suffixes, level_counts, parent_probs[positions], left_out=1
                )
            )
            parent_probs[positions] = suffix_probs[-1]
        node_probs = smoothing.below(nodes, entry_counts, parent_probs, left_out=1)

        positions = np.concatenate([positions for positions, _ in levels])
        depths = np.repeat(np.arange(len(levels)), list(map(len, suffix_probs)))
        gains = entry_counts[positions] * np.log(
            node_probs[positions] / np.concatenate(suffix_probs)
        )
        terms = pa.table(
            {"node": nodes[positions], "suffix_depth": depths, "gain": gains}
        )
        return terms.group_by(["node", "suffix_depth"], use_threads=False).aggregate(
            [("gain", "sum")]
        )

    blocks = counts.rows.withColumnRenamed("shard", "block")
    schema = "node int, suffix_depth bigint, gain_sum double"
    partial_gains = counts.look_up(
        blocks,
        counts.n_shards,
        lambda entries: get_suffix_keys_and_levels(entries)[0],
        compute_partial_gains,
        schema,
    )
    gains_by_suffix = partial_gains.groupBy("node", "suffix_depth").agg(
        *named_exprs(gain="sum(gain_sum)")
    )
    min_gains = store(
        gains_by_suffix.groupBy("node").agg(*named_exprs(gain="min(gain)"))
    )
    gains = _scatter_to_nodes(min_gains.toArrow(), "gain", len(contexts.hashes))
    release(min_gains)
    return gains


def _scatter_to_nodes(table: pa.Table, column: str, n_nodes: int) -> np.ndarray:
    values = table[column].to_numpy()
    node_values = np.zeros(n_nodes, values.dtype)
    node_values[table["node"].to_numpy()] = values
    return node_values
