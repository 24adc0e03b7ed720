import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import top_k
from starsift.llm.top_k import (
    HIGHEST,
    LOWEST,
    SortedLists,
    VectorIndex,
    partition_vectors,
    quantize,
    find_top_inner_products,
)
from tests.llm.corpora import make_docs_df
from tests.support import make_df, get_executed_plan, collect_sorted_rows

COMPONENTS = st.integers(-3, 3) | st.sampled_from([2**31 + 1, -(2**40), HIGHEST])
VECTORS = st.lists(st.tuples(COMPONENTS, st.integers(-3, 3)), min_size=1, max_size=120)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        scores = [
            (-min(max(score, LOWEST), HIGHEST), vec_id)
            for score, vec_id in products
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(vectors=VECTORS, repeats=st.integers(1, 9), k=st.integers(1, 30))
def test_early_termination_matches_brute_force(vectors, repeats, k):
    vectors = vectors * repeats
    lists = SortedLists(np.arange(len(vectors)), np.array(vectors))
    actual = lists.search(np.arange(1), np.array(vectors[:1]), k).T.tolist()
    expected = brute_force_top_k([(0, vectors[0])], enumerate(vectors), k)
    assert actual == [[0, vec_id, score] for _, _, vec_id, score in expected]


def test_search_prunes_most_rows_when_norms_vary():
    rng = np.random.default_rng(1)
    vectors = (
        100 * rng.normal(size=(20_000, 8)) * rng.lognormal(size=(20_000, 1))
    ).astype(np.int64)
    lists = SortedLists(np.arange(20_000), vectors)
    lists.search(np.arange(51), np.vstack([vectors[:50], np.zeros(8, np.int64)]), 5)
    assert lists.n_scored < 0.05 * 50 * 20_000


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (i, [rng.randint(-3, 3) / 7 for _ in range(rng.choice([0, 2, 4, 4, 4]))])
        for i in range(-20, 200)
    ]
    rows += [rows[5], (300, [1e30, -1e300])]
    invalid_rows = [
        (None, [9.0]),
        (400, None),
        (401, [None]),
        (402, [math.nan]),
        (403, [math.inf]),
    ]
    vectors = quantize(
        make_docs_df(
            spark, rows + invalid_rows, "vec_id bigint, embedding array<double>"
        )
    )
    result_df = find_top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, 4, shard_rows=60, block_rows=20
    )

    quantized = [
        (i, [min(max(math.floor(256 * x), LOWEST), HIGHEST) for x in vector])
        for i, vector in rows
    ]
    queries = {i: vector for i, vector in quantized if i % 5 == 0}
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k(queries.items(), quantized, 4)
    )


def test_skewed_id_is_distributed_across_all_shards(spark):
    rows = [
        (7, [3, i % 2]) if i % 3 == 0 else (i, [i % 5 - 2, i % 11 - 5])
        for i in range(1500)
    ]
    vectors = make_docs_df(spark, rows, "vec_id bigint, vector array<bigint>")
    sharded_df, n_shards = partition_vectors(vectors, "shard", 150)
    assert (
        n_shards == 10
        and max(n for _, n in sharded_df.groupBy("shard").count().collect()) < 220
    )

    result_df = find_top_inner_products(
        vectors.filter("vec_id % 100 = 1"), vectors, shard_rows=150
    )
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k([row for row in rows if row[0] % 100 == 1], rows, 5)
    )


def test_search_avoids_candidate_shuffle_and_prunes_later_shards_by_kth_score(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    matrix = (100 * rng.normal(size=(6000, 24)) * rng.lognormal(size=(6000, 1))).astype(
        np.int64
    )
    rows = list(enumerate(matrix.tolist()))
    vectors = make_df(spark, rows, "vec_id bigint, vector array<bigint>")
    index = VectorIndex(
        vectors, shard_rows=300 // spark.sparkContext.defaultParallelism + 1
    )

    plans, original_store = [], top_k.store
    monkeypatch.setattr(
        top_k,
        "store",
        lambda df: plans.append(get_executed_plan(df)) or original_store(df),
    )
    result_df = index.search(vectors.filter("vec_id % 100 = 0"), block_rows=10)
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k(rows[::100], rows, 5)
    )
    search_input_plans = [
        plan.partition("MapInArrow")[2] for plan in plans if "lists" in plan
    ]
    assert len(search_input_plans) >= 12 and not any(
        "Exchange" in plan for plan in search_input_plans
    )
    assert index.n_scored.value < 0.15 * 60 * 6000
