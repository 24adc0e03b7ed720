import random
from collections import Counter
from unittest.mock import patch

import pytest
from starsift.operators import cores
from starsift.operators.cores import filter_k_core
from starsift.sources.snapshots import open_snapshot
from tests.support import make_ratings_df, collect_sorted_rows


def brute_force_k_core(rows, min_user_movies=5, min_movie_users=5):
    while True:
        edges = {row[:2] for row in rows}
        user_degrees, movie_degrees = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        filtered_rows = [
            row
            for row in rows
            if user_degrees[row[0]] >= min_user_movies
            and movie_degrees[row[1]] >= min_movie_users
        ]
        if filtered_rows == rows:
            return Counter(
                (*row, user_degrees[row[0]], movie_degrees[row[1]]) for row in rows
            )
        rows = filtered_rows


def test_k_core_counts_duplicate_edges_once_and_is_idempotent(spark, no_broadcast):
    rng = random.Random(1)
    rows = [
        (rng.randrange(120), int(rng.expovariate(0.04)), 3.0, rng.choice([None, 1]))
        for _ in range(700)
    ]
    rows += [(500, 0, 1.0, ts) for ts in range(9)]
    core_df = filter_k_core(make_ratings_df(spark, rows), 4, 5)
    expected = brute_force_k_core(rows, 4, 5)
    assert 100 < expected.total() < 600
    assert (
        Counter(collect_sorted_rows(core_df))
        == expected
        == Counter(collect_sorted_rows(filter_k_core(core_df, 4, 5)))
    )


def test_k_core_prunes_long_chain_in_few_iterations_and_preserves_ring(spark):
    chain = [
        (user_id, user_id + offset, 4.0, 0)
        for user_id in range(300)
        for offset in range(5)
    ]
    ring = [
        (1000 + user_id, 1000 + (user_id + offset) % 40, 4.0, 0)
        for user_id in range(40)
        for offset in range(5)
    ]
    with patch.object(cores, "_without", wraps=cores._without) as prune_spy:
        core_df = filter_k_core(
            make_ratings_df(spark, [*chain, *ring, (150, 1000, 4.0, 0)])
        )
    assert collect_sorted_rows(core_df) == sorted((*row, 5, 5) for row in ring)
    assert prune_spy.call_count <= cores.FIRST_CASCADE_ROUND + 2
