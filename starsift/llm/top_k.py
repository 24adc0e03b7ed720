"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates are partitioned once into shards by descending norm, and each shard is stored with a sorted list per
dimension. Queries are then broadcast in bounded-size blocks, so the shards are never shuffled again. A query scans each
list in descending order if its own component is positive, or ascending if negative, and scores the rows it encounters.
The values at the current depth give an upper bound on the score of every unseen row, and the query terminates once
that bound cannot beat its k-th result.

Shards are searched in rounds of increasing size. Each round uses a query's current k-th score as a threshold, so later
shards are pruned early or skipped entirely.

Pruning depends on the data: queries terminate early if norms or components vary widely, and late if vectors are spread
uniformly over many dimensions. The result is exact either way.
"""

import io
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from starsift.functions.expressions import named_exprs
from starsift.llm.arrays import lookup_indices, positions_within_runs
from starsift.llm.rows import store
from starsift.operators.ranking import rank_all, top_k_per_group
from starsift.session import run_concurrently
from starsift.sources.scratch import release, temporary_tables
from starsift.sources.tables import empty_table

NEIGHBORS = 5
SCALE = 256

SHARD_ROWS = 16_384

# Query blocks are broadcast, so limit both their row count and their number of 8-byte components.
BLOCK_ROWS = 65_536
MAX_BLOCK_COMPONENTS = 2**22

# The first round searches one shard per core. Each later round multiplies the total shards searched by this factor.
ROUND_GROWTH = 16

HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Query batch size for scanning the sorted lists, and the initial scan depth, which doubles on each iteration.
QUERIES_PER_SCAN = 128
FIRST_DEPTH = 8

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(scale * x)`` for each component x of ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    vector = f"transform(embedding, x -> floor({scale} * double(x)))"
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}").select(
        *named_exprs(vec_id="bigint(vec_id)", vector=vector)
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = NEIGHBORS,
    *,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates per query (all if fewer): ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantize``; other columns are ignored. Ties go to the smaller id, and a query
    never matches its own id. Vectors with fewer dimensions are zero-padded. Scores are clamped to the int64 range.
    Duplicate candidate rows are kept. Queries are deduplicated by id, keeping the lexicographically greatest vector.
    The result is empty if either input is empty.
    """
    index = VectorIndex(candidates, shard_rows)
    top_hits = index.search(queries, k, block_rows)
    release(index.shards)
    return top_hits


class VectorIndex:
    """A reusable search index that materializes the candidates' sorted lists in the ``shards`` table.

    The ``n_scored`` accumulator counts the query-candidate pairs scored across all searches.
    """

    def __init__(self, candidates: DataFrame, shard_rows: int = SHARD_ROWS):
        n_cores = candidates.sparkSession.sparkContext.defaultParallelism

        def get_round_index(shard: int) -> int:
            return next(
                round_index
                for round_index in count()
                if shard < n_cores * ROUND_GROWTH**round_index
            )

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            sorted_lists = SortedLists(rows["vec_id"].to_numpy(), _to_matrix(rows))
            return pa.table(
                {
                    "lists": [sorted_lists.to_bytes()],
                    "round": [get_round_index(rows["shard"][0].as_py())],
                }
            )

        with temporary_tables() as temp_tables:
            partitioned, n_shards = partition_vectors(candidates, "shard", shard_rows)
            self.shards = store(
                partitioned.groupBy("shard").applyInArrow(
                    build_shard, "lists binary, round bigint"
                ),
                "round",
            )
            temp_tables.remove(self.shards)
        self.n_rounds = get_round_index(n_shards - 1) + 1
        self.n_scored = candidates.sparkSession.sparkContext.accumulator(0)

    def search(
        self, queries: DataFrame, k: int = NEIGHBORS, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Return the materialized top ``k`` candidates per query, as described in ``find_top_inner_products``."""
        if k < 1:
            raise ValueError("k must be at least 1")
        distinct_queries = store(
            queries.groupBy("vec_id").agg(*named_exprs(vector="max(vector)"))
        )
        n_queries, n_dims = distinct_queries.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 0)"
        ).first()
        n_blocks = math.ceil(
            max(n_queries / block_rows, n_queries * n_dims / MAX_BLOCK_COMPONENTS, 1)
        )
        blocks = [
            distinct_queries.filter(f"pmod(xxhash64(vec_id), {n_blocks}) = {block}")
            for block in range(n_blocks)
        ]
        block_results = run_concurrently(
            queries.sparkSession,
            [partial(self._search_block, block, k) for block in blocks],
        )
        release(distinct_queries)
        return reduce(DataFrame.union, block_results).select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )

    def _search_block(self, block: DataFrame, k: int) -> DataFrame:
        sc = block.sparkSession.sparkContext
        query_table = block.toArrow()
        n_scored = self.n_scored
        ids = query_table["vec_id"].to_numpy()
        min_scores = np.full(query_table.num_rows, LOWEST)
        broadcast_vectors = sc.broadcast(_to_matrix(query_table))

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sorted_lists in (
                SortedLists.from_bytes(shard.as_py())
                for batch in batches
                for shard in batch["lists"]
            ):
                for query_slice in (
                    slice(start, start + QUERIES_PER_SCAN)
                    for start in range(0, len(ids), QUERIES_PER_SCAN)
                ):
                    shard_hits = sorted_lists.search(
                        ids[query_slice],
                        broadcast_vectors.value[query_slice],
                        k,
                        min_scores[query_slice],
                    )
                    yield pa.record_batch(
                        list(shard_hits), ["query_id", "vec_id", "score"]
                    )
                n_scored.add(sorted_lists.n_scored)

        top_hits = empty_table(block.sparkSession, HITS_SCHEMA)
        for round_index in range(self.n_rounds):
            if round_index:
                kth_hits = top_hits.filter(f"place = {k}").toArrow()
                min_scores[lookup_indices(kth_hits["query_id"].to_numpy(), ids)] = (
                    kth_hits["score"].to_numpy()
                )
            hits = (
                self.shards.filter(f"round = {round_index}")
                .mapInArrow(search_shards, HITS_SCHEMA)
                .union(top_hits.drop("place"))
            )
            previous_hits = top_hits
            top_hits = store(
                top_k_per_group(hits, "query_id", [desc("score"), "vec_id"], k)
            )
            release(previous_hits)
        broadcast_vectors.destroy()
        return top_hits


def partition_vectors(
    vectors: DataFrame, part: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Partition vectors by descending norm. Return them with the partition id in column ``part``, and the partition count.

    A materialized row id breaks ties, which spreads heavily duplicated rows and keeps retries deterministic.
    """
    sort_keys = named_exprs(
        norm="aggregate(vector, 0D, (sum, x) -> sum + x * double(x))",
        copy="monotonically_increasing_id()",
    )
    with_sort_keys = store(vectors.select("vec_id", "vector", *sort_keys))
    ranked = rank_all(with_sort_keys, [desc("norm"), "vec_id", "copy"])
    partitioned = ranked.select(
        "vec_id",
        "vector",
        expr(f"int((place - 1) DIV {rows_per_partition})").alias(part),
    )
    return partitioned, math.ceil(with_sort_keys.count() / rows_per_partition) or 1


class SortedLists:
    """A shard's vectors with their sort order along each dimension. Input rows must be sorted by id."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, ascending: np.ndarray | None = None
    ):
        self.ids, self.vectors = ids, vectors
        self.ascending = np.argsort(vectors, axis=0) if ascending is None else ascending
        self.longest = np.linalg.norm(vectors, axis=1).max()
        self.n_scored = 0

    def to_bytes(self) -> bytes:
        """Serialize the arrays, downcasting the vectors and sort order to the smallest dtypes that fit."""
        component_dtype = np.min_scalar_type(
            min(self.vectors.min(initial=0), ~self.vectors.max(initial=0))
        )
        buffer = io.BytesIO()
        order = self.ascending.astype(np.min_scalar_type(len(self.ids)))
        np.savez(
            buffer,
            ids=self.ids,
            vectors=self.vectors.astype(component_dtype),
            ascending=order,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "SortedLists":
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: ArrayLike = LOWEST,
    ) -> np.ndarray:
        """Return query ids, candidate ids and scores for each query's top ``k`` rows that meet its minimum score."""
        n_dims = self.vectors.shape[1]
        min_scores = np.broadcast_to(min_scores, len(queries))
        queries = np.pad(queries, ((0, 0), (0, n_dims)))[:, :n_dims]
        can_reach_min = (
            np.linalg.norm(queries, axis=1) * self.longest * (1 + 1e-9) >= min_scores
        )
        n_rows = len(self.ids)
        dimensions = np.arange(queries.shape[1])
        ascending = self.ascending
        descending = self.ascending[::-1]
        best_scores = np.full((len(queries), k), LOWEST)
        best_rows = np.full((len(queries), k), n_rows)
        active, seen, depth = np.flatnonzero(can_reach_min), np.zeros(n_rows, bool), 0
        while len(active):
            active_queries = queries[active]
            window = slice(depth, max(2 * depth, FIRST_DEPTH))
            # Scan the id order as an extra sorted list. It gives a lower bound on unseen ids, which is used to break ties.
            scanned = np.zeros(n_rows, bool)
            scanned[window] = True
            scanned[descending[window, (active_queries > 0).any(axis=0)]] = scanned[
                ascending[window, (active_queries < 0).any(axis=0)]
            ] = True
            rows = np.flatnonzero(scanned & ~seen)
            seen, depth = seen | scanned, window.stop

            scores = compute_inner_products(active_queries, self.vectors[rows])
            allowed = query_ids[active, None] != self.ids[rows]
            merged = _merge(
                best_scores[active], best_rows[active], scores, rows, allowed
            )
            best_scores[active], best_rows[active] = merged
            self.n_scored += scores.size
            if seen.all():
                break
            frontier = np.hstack(
                [
                    self.vectors[order[depth], dimensions]
                    for order in (descending, ascending)
                ]
            )
            upper_bounds = compute_inner_products(
                np.hstack(
                    [np.maximum(active_queries, 0), np.minimum(active_queries, 0)]
                ),
                frontier[None],
            )[:, 0]
            kth_score = best_scores[active, -1]
            kth_row = best_rows[active, -1]
            may_improve = (upper_bounds > kth_score) | (
                (upper_bounds == kth_score) & (kth_row > depth)
            )
            active = active[may_improve & (upper_bounds >= min_scores[active])]
        query_indices, ranks = np.nonzero(
            (best_rows < n_rows) & (best_scores >= min_scores[:, None])
        )
        return np.array(
            [
                query_ids[query_indices],
                self.ids[best_rows[query_indices, ranks]],
                best_scores[query_indices, ranks],
            ]
        )


def compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer rows, using doubles below 2 ** 53 and Python ints otherwise."""
    a, b = left.astype(float), right.astype(float)
    products = np.clip(a @ b.T, -(2.0**53), 2.0**53).astype(np.int64)
    a_norms = np.linalg.norm(a, axis=1)
    b_norms = np.linalg.norm(b, axis=1)
    if a_norms.max(initial=0) * b_norms.max(initial=0) >= 2**52:
        for i, j in np.argwhere(np.outer(a_norms, b_norms) >= 2**52):
            products[i, j] = min(
                max(math.sumprod(left[i].tolist(), right[j].tolist()), LOWEST), HIGHEST
            )
    return products


def _merge(
    best_scores: np.ndarray,
    best_rows: np.ndarray,
    scores: np.ndarray,
    rows: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ``allowed`` new rows into each query's current top k, and return the scores and rows in rank order."""
    n_queries, k = best_scores.shape
    kth_scores = np.partition(
        np.hstack([best_scores, np.where(allowed, scores, LOWEST)]), -k, axis=1
    )[:, [-k]]
    query_indices, columns = np.nonzero(allowed & (scores >= kth_scores))
    all_scores = np.append(best_scores, scores[query_indices, columns])
    all_rows = np.append(best_rows, rows[columns])
    all_query_indices = np.append(np.repeat(np.arange(n_queries), k), query_indices)
    top_indices = np.lexsort([all_rows, ~all_scores, all_query_indices])[
        positions_within_runs(np.bincount(all_query_indices)) < k
    ]
    return all_scores[top_indices].reshape(n_queries, k), all_rows[top_indices].reshape(
        n_queries, k
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((rows.num_rows, lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
