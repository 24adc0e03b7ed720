"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996).

1. Every context up to a maximum length is a candidate, however rare. Frequent contexts form the ``trunk``. Each token
   is shuffled once, with its preceding words, to the shard that owns its branch of rare contexts (see ``branches``).
2. Next-token counts are computed for every candidate over all training texts.
3. A candidate becomes a state if its next-token distribution diverges enough from that of every shorter suffix. The
   Kullback-Leibler divergence uses a leave-one-out estimate, because on sparse counts the plug-in estimate is large
   for any context.
4. Each token is scored on its shard, using the longest state that is a suffix of the preceding text. Only per-row
   partial sums are shuffled back.

``score_corpus`` fits and scores while routing each token only once. ``fit_suffix_tree`` returns a reusable model for
scoring other texts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.expressions import named_exprs
from starsift.llm.arrays import (
    counts_to_offsets,
    pack_by_shard,
    factorize_keys,
    mix_hashes,
    shard_of,
    unpack_arrays,
)
from starsift.llm.blocks import compute_relay_fanout
from starsift.llm.branches import (
    BRANCH_SCHEMA,
    BranchBlock,
    Layer,
    Trunk,
    layers_from_rows,
    layers_to_rows,
)
from starsift.llm.contexts import Contexts, TokenBatch
from starsift.llm.rows import store
from starsift.llm.trunk import Corpus, DivergenceTest, NextTokenCounts, fit_trunk
from starsift.sources.scratch import release
from starsift.sources.snapshots import open_snapshot, publishing

MAX_DEPTH = 4

# Minimum share of all tokens for a context to be in the trunk. Affects where a context is counted, but not the scores.
TRUNK_SHARE = 0.01

# Bytes of input text per shard. With their windows and counts, the tokens take dozens of times more space.
BLOCK_BYTES = 3 * 2**20

# Windows are far larger than their text, so shards run in up to this many sequential waves, each freeing its files.
MAX_WAVES = 4

# Minimum gain of a state over its suffixes, in nats: per token, and in total.
MIN_DIVERGENCE = 0.01
MIN_EVIDENCE = 5.0

WINDOWS_SCHEMA = "shard int, homes binary, rows binary, learns binary, windows binary"
SUMS_SCHEMA = "row_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, depth bigint"
SUM_TYPES = {
    "n_tokens": np.uint32,
    "n_known": np.uint32,
    "base_score": float,
    "score": float,
    "depth": np.uint32,
}
SUM_CELLS_SCHEMA = ", ".join(
    ["shard int", *(f"{name} binary" for name in ("rows", *SUM_TYPES))]
)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    Attributes:
        trunk: the frequent contexts and their total counts, root first.
        followers: next-token counts for the trunk contexts.
        branches: the rare states and their suffixes, keyed by ``shard``, with one row per context and next token.
    """

    trunk: pa.Table
    followers: NextTokenCounts
    branches: DataFrame
    max_depth: int

    @property
    def train_tokens(self) -> int:
        return self.trunk["n_tokens"][0].as_py()

    def count_states(self) -> int:
        rare_states = self.branches.where("is_state").select("context").distinct()
        return int(self.trunk["is_state"].to_numpy().sum()) + rare_states.count()

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return the log10 probability of each row's full text, including the end token, as ``score``.

        ``base_score`` is the same under the root (unigram) model, ``n_known`` counts the tokens seen in training, and
        ``mean_depth`` is the mean length of the states used. A null or empty text has only the end token. Very long
        texts are split into overlapping chunks, which does not affect scores. Every row is scored, including duplicates
        and rows with a null id. Other columns are ignored, and empty input returns no rows.
        """
        corpus = Corpus.of(docs, "false", self.max_depth, block_bytes)
        max_depth = self.max_depth
        copies = _compute_shard_replicas(
            corpus, Contexts.from_table(self.trunk), self.followers.n_shards
        )
        mapping = {
            "shard": np.repeat(np.arange(len(copies)), copies),
            "block": np.arange(copies.sum(), dtype=np.int32),
        }
        # Safe to broadcast: the mapping has fewer than 3 * ``MAX_SHARDS`` rows.
        model = self.branches.join(
            broadcast(docs.sparkSession.createDataFrame(pa.table(mapping))), "shard"
        )
        router = _TokenRouter(
            corpus,
            Trunk.from_table(self.trunk),
            self.followers,
            copies,
            model.drop("shard"),
        )
        return router.score(lambda block, cells: layers_from_rows(cells, max_depth))

    def save(self, path: str) -> None:
        spark = self.branches.sparkSession
        trunk = spark.createDataFrame(
            self.trunk.append_column("node", pa.array(range(self.trunk.num_rows)))
        )
        with publishing(spark, path) as draft:
            draft.write(
                trunk=trunk, followers=self.followers.rows, branches=self.branches
            )
            draft.info.update(
                n_shards=self.followers.n_shards, max_depth=self.max_depth
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuffixTree":
        snapshot = open_snapshot(spark, path)
        trunk = snapshot.table("trunk").toArrow().sort_by("node").drop_columns("node")
        followers = NextTokenCounts(
            snapshot.table("followers"), snapshot.info["n_shards"]
        )
        return cls(
            trunk, followers, snapshot.table("branches"), snapshot.info["max_depth"]
        )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = MAX_DEPTH,
    trunk_share: float = TRUNK_SHARE,
    min_divergence: float = MIN_DIVERGENCE,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTree:
    """Fit a suffix tree on the full text of every row, including duplicates. Scores do not depend on partitioning.

    Texts are tokenized into ASCII-lowercased words plus an end token, and tokens are compared by 64-bit hash. Null
    texts are treated as empty, and very long texts are read in overlapping chunks. With empty input, the model contains
    only the unknown token and assigns it probability 1.
    """
    divergence_test = _make_divergence_test(max_depth, trunk_share, min_divergence)
    corpus = Corpus.of(docs, "true", max_depth, block_bytes)
    nodes, next_counts = fit_trunk(corpus, trunk_share, divergence_test)

    def fit_block(block: BranchBlock, cells: pa.Table) -> pa.Table:
        rows = layers_to_rows(
            block.grow(unpack_arrays(cells["learns"], bool), divergence_test)
        )
        return rows.append_column("shard", pa.repeat(cells["block"][0], rows.num_rows))

    schema = from_arrow_schema(BRANCH_SCHEMA).add("shard", "integer").toDDL()
    branches = list(
        map(
            store,
            _TokenRouter(corpus, Trunk.from_table(nodes), next_counts).waves(
                fit_block, schema
            ),
        )
    )
    release(corpus.texts)
    return SuffixTree(nodes, next_counts, reduce(DataFrame.union, branches), max_depth)


def score_corpus(
    docs: DataFrame,
    learn_from: str = "true",
    max_depth: int = MAX_DEPTH,
    trunk_share: float = TRUNK_SHARE,
    min_divergence: float = MIN_DIVERGENCE,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit on the rows matching ``learn_from`` and score all rows.

    Equivalent to ``fit_suffix_tree(docs.where(learn_from)).score(docs)``, including edge cases, with an extra
    ``train_tokens`` column. Each branch is fitted and used for scoring in the same task, which halves the work and
    avoids materializing the branches.
    """
    divergence_test = _make_divergence_test(max_depth, trunk_share, min_divergence)
    corpus = Corpus.of(docs, learn_from, max_depth, block_bytes)
    nodes, next_counts = fit_trunk(corpus, trunk_share, divergence_test)
    router = _TokenRouter(corpus, Trunk.from_table(nodes), next_counts)
    scores = router.score(
        lambda block, cells: block.grow(
            unpack_arrays(cells["learns"], bool), divergence_test
        )
    )
    release(next_counts.rows)
    return scores.select("*", *named_exprs(train_tokens=f"{nodes['n_tokens'][0]}L"))


def _make_divergence_test(
    max_depth: int, trunk_share: float, min_divergence: float
) -> DivergenceTest:
    if max_depth < 0 or not 0 < trunk_share <= 1:
        raise ValueError(
            "the depth can't be negative, and the share must be above 0 and at most 1"
        )
    return lambda gains, n_tokens: (
        gains / np.maximum(n_tokens, 1) >= min_divergence
    ) & (gains >= MIN_EVIDENCE)


@dataclass(frozen=True)
class _TokenRouter:
    """Routes each token of a corpus to the block that owns its branch.

    A block is a shard, or one replica of a shard if ``copies`` gives replica counts. ``model`` holds previously fitted
    branches, keyed by ``block``.
    """

    corpus: Corpus
    trunk: Trunk
    followers: NextTokenCounts
    copies: np.ndarray | None = None
    model: DataFrame | None = None

    def score(
        self, get_layers: Callable[[BranchBlock, pa.Table], list[Layer]]
    ) -> DataFrame:
        """Materialize per-row scores and release the corpus. ``get_layers`` returns the branch layers of a block."""
        n_shards = math.ceil(self.corpus.n_shards / MAX_WAVES)

        def score_block(block: BranchBlock, cells: pa.Table) -> pa.Table:
            row_ids = unpack_arrays(cells["rows"].drop_null(), np.uint64)
            scores = block.score(get_layers(block, cells))
            row_ids, sums = _sum_by_row(row_ids, {"n_tokens": None, **scores})
            shard_ids = shard_of(mix_hashes(row_ids), n_shards)
            order = _sort_by_block(shard_ids, np.arange(len(row_ids)))
            downcast = {
                name: sums[name][order].astype(dtype)
                for name, dtype in SUM_TYPES.items()
            }
            return pack_by_shard(shard_ids[order], rows=row_ids[order], **downcast)

        def merge_sums(cells: pa.Table) -> pa.Table:
            partial_sums = {
                name: unpack_arrays(cells[name], dtype)
                for name, dtype in SUM_TYPES.items()
            }
            row_ids, sums = _sum_by_row(
                unpack_arrays(cells["rows"], np.uint64), partial_sums
            )
            upcast = {
                name: sums[name].astype(np.promote_types(dtype, np.int64))
                for name, dtype in SUM_TYPES.items()
            }
            return pa.table({"row_id": row_ids.view(np.int64), **upcast})

        waves = self.waves(score_block, SUM_CELLS_SCHEMA)
        parts = [
            store(cells.groupBy("shard").applyInArrow(merge_sums, SUMS_SCHEMA))
            for cells in waves
        ]
        totals = (
            reduce(DataFrame.union, parts)
            .groupBy("row_id")
            .agg(*(F.sum(name).alias(name) for name in SUM_TYPES))
        )
        joined = self.corpus.texts.select("row_id", "doc_id").join(totals, "row_id")
        scores = store(
            joined.withColumn("mean_depth", expr("depth / n_tokens")).drop(
                "row_id", "depth"
            )
        )
        release(self.corpus.texts, *parts)
        return scores

    def waves(
        self, block_fn: Callable[[BranchBlock, pa.Table], pa.Table], schema: str
    ) -> list[DataFrame]:
        """Apply ``block_fn`` to each block and its packed rows, returning one DataFrame per wave.

        Waves are sized to keep all cores busy.
        """
        trunk = self.trunk
        window_size = self.corpus.max_depth + 1

        def unpack_windows(cells: pa.Table) -> np.ndarray:
            return unpack_arrays(cells["windows"].drop_null(), np.uint64).reshape(
                -1, window_size
            )

        def get_keys(cells: pa.Table) -> np.ndarray:
            return trunk.keys(unpack_windows(cells))

        def run_block(
            cells: pa.Table, lookup_counts: Callable[[np.ndarray], np.ndarray]
        ) -> pa.Table:
            return block_fn(
                BranchBlock(trunk, unpack_windows(cells), lookup_counts), cells
            )

        n_blocks = (
            self.followers.n_shards if self.copies is None else int(self.copies.sum())
        )
        n_cores = self.corpus.texts.sparkSession.sparkContext.defaultParallelism
        n_waves = min(MAX_WAVES, math.ceil(n_blocks / (3 * n_cores)))
        waves = [
            range(n_blocks * i // n_waves, n_blocks * (i + 1) // n_waves)
            for i in range(n_waves)
        ]
        return [
            self.followers.look_up(
                self._cells(wave), len(wave), get_keys, run_block, schema
            )
            for wave in waves
        ]

    def _cells(self, wave: range) -> DataFrame:
        fanout = compute_relay_fanout(len(wave))
        window_bytes = 8 * (self.corpus.max_depth + 1)
        dtypes = {
            "homes": np.int32,
            "rows": np.int64,
            "learns": bool,
            "windows": np.dtype((np.void, window_bytes)),
        }
        assign_blocks = partial(
            _assign_token_blocks,
            contexts=self.trunk.contexts,
            n_shards=self.followers.n_shards,
            copies=self.copies,
        )

        def pack_tokens(tokens: TokenBatch) -> list[pa.RecordBatch]:
            block_ids = assign_blocks(tokens)
            order = _sort_by_block(
                block_ids,
                np.flatnonzero((block_ids >= wave.start) & (block_ids < wave.stop)),
            )
            windows = (
                np.ascontiguousarray(tokens.windows[order])
                .view(dtypes["windows"])
                .ravel()
            )
            row_ids = tokens.repeated("row_id")[order]
            is_train = tokens.repeated("learns")[order]
            return pack_by_shard(
                block_ids[order] // fanout,
                homes=block_ids[order],
                rows=row_ids,
                learns=is_train,
                windows=windows,
            ).to_batches()

        def repack_by_block(cells: pa.Table) -> pa.Table:
            columns = {
                name: unpack_arrays(cells[name], dtype)
                for name, dtype in dtypes.items()
            }
            order = _sort_by_block(columns["homes"], np.arange(len(columns["homes"])))
            return pack_by_shard(
                columns["homes"][order],
                **{name: values[order] for name, values in columns.items()},
            )

        cells = self.corpus.scan(pack_tokens, WINDOWS_SCHEMA)
        if fanout > 1:
            relays = cells.withColumn("relay", spark_partition_id() % fanout).groupBy(
                "shard", "relay"
            )
            cells = relays.applyInArrow(repack_by_block, WINDOWS_SCHEMA)
        cells = cells.drop("homes").withColumnRenamed("shard", "block")
        if self.model is None:
            return cells
        return cells.unionByName(
            self.model.where(col("block").between(wave[0], wave[-1])),
            allowMissingColumns=True,
        )


def _assign_token_blocks(
    tokens: TokenBatch,
    contexts: Contexts,
    n_shards: int,
    copies: np.ndarray | None = None,
) -> np.ndarray:
    """Return the block id of each token.

    A token whose contexts are all in the trunk can be processed on any block, so it is routed by its text chunk's salt.
    """
    salts = tokens.salts()
    shards = shard_of(contexts.exits(tokens.windows, otherwise=salts), n_shards)
    if copies is None:
        return shards
    return (
        counts_to_offsets(copies)[shards] + salts.astype(np.uint32) % copies[shards]
    ).astype(np.int32)


def _sort_by_block(block_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``positions`` sorted by block id, with ties broken by position."""
    return np.sort(block_ids[positions].astype(np.int64) << 32 | positions) & (
        2**32 - 1
    )


def _sum_by_row(
    row_ids: np.ndarray, columns: dict[str, np.ndarray | None]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the distinct row ids and the sum of each column per id. A ``None`` column yields a count."""
    unique_ids, codes = factorize_keys(row_ids)
    return unique_ids, {
        name: np.bincount(codes, values) for name, values in columns.items()
    }


def _compute_shard_replicas(
    corpus: Corpus, contexts: Contexts, n_shards: int
) -> np.ndarray:
    """Estimate from a sample how many replica blocks each shard needs.

    This mitigates skew, since contexts that were rare in training may be common in the texts being scored.
    """
    rate = corpus.sampling_rate(1 / corpus.n_shards)

    def sample(tokens: TokenBatch) -> list[pa.RecordBatch]:
        return [
            pa.record_batch(
                {
                    "shard": _assign_token_blocks(tokens, contexts, n_shards)[
                        tokens.drawn(rate)
                    ]
                }
            )
        ]

    loads = corpus.scan(sample, "shard int").groupBy("shard").count().toArrow()
    copies = np.ones(n_shards, np.int64)
    counts = loads["count"].to_numpy()
    copies[loads["shard"].to_numpy()] = np.maximum(
        np.rint(counts * corpus.n_shards / max(counts.sum(), 1)), 1
    )
    return copies
