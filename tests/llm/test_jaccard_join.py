import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest

from starsift.llm import blocks, token_groups
from starsift.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_sorted_rows


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_components(rows, width, threshold_pct):
    sets = [get_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
            and b not in components[a]
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    for (doc_id, _), shingles, component in zip(rows, sets, components):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, len(component)


def generate_overlapping_texts(rng):
    """Generate edit chains, variants, prefixes and passage mixes with similarities below, at and above the threshold."""
    passages = [generate_text(rng, rng.randint(8, 60)) for _ in range(7)]
    texts = [
        " ".join(
            [
                *rng.sample(passages, rng.randint(1, 3)),
                generate_text(rng, rng.randint(0, 9)),
            ]
        )
        for _ in range(150)
    ]
    for _ in range(6):
        original = edited = generate_text(rng, 90, per_line=90)
        for _ in range(20):
            edited = apply_random_edits(rng, edited, rng.randint(1, 3))
            texts += [edited, apply_random_edits(rng, original, rng.randint(0, 4))]
    words = generate_text(rng, 400).split()
    texts += [" ".join(words[:n]) for n in (20, 24, 29, 36, 84, 104, 130, 400)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, group_tokens, relayed",
    [(5, 80, 500, True), (1, 55, 65_536, False)],
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, group_tokens, relayed
):
    if relayed:
        monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", 1)
        monkeypatch.setattr(token_groups, "PAIRS_PER_TILE", 4)
    rows = with_edge_case_rows(generate_overlapping_texts(random.Random(width)))
    docs = make_docs_df(spark, rows)
    components = find_similarity_components(
        docs, width, percent, block_bytes=30_000, group_tokens=group_tokens
    )
    assert Counter(collect_sorted_rows(components)) == Counter(
        brute_force_components(rows, width, percent)
    )


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = list(enumerate([*generate_overlapping_texts(random.Random(7)), None]))
    sets = {doc_id: get_shingles(text, 5) for doc_id, text in rows}
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    similar_pairs, membership = find_similar_pairs(
        make_docs_df(spark, rows), group_tokens=500
    )
    assert collect_sorted_rows(membership) == [
        (doc_id, canonical_ids.get(shingles)) for doc_id, shingles in sets.items()
    ]
    ids = sorted(canonical_ids.values())
    all_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(ids, 2)
    ]
    assert collect_sorted_rows(similar_pairs) == [
        pair for pair in all_pairs if pair[2] >= 0.8
    ]


def test_duplicate_clusters_boilerplate_and_templates_need_few_comparisons(spark):
    rng = random.Random(3)
    original = generate_text(rng, 120, per_line=120)
    boilerplate = generate_text(rng, 100)
    texts = [
        original,
        *(apply_random_edits(rng, original, 2) for _ in range(2000)),
        *[generate_text(rng, 50)] * 2000,
    ]
    texts += [f"{boilerplate} own{i} {generate_text(rng, 20)}" for i in range(2000)]
    template = generate_text(rng, 104)
    texts += [
        " ".join([template, *(f"entry{i}.{j}" for j in range(2 if i % 2 else 24))])
        for i in range(3000)
    ]
    route_queries = token_groups._route_queries
    query_counts = []

    def count_queries(*args):
        routed = route_queries(*args)
        query_counts.append(routed.selectExpr("explode(queries)").count())
        return routed

    with patch.object(token_groups, "_route_queries", count_queries):
        components = find_similarity_components(
            make_docs_df(spark, list(enumerate(texts))), group_tokens=4096
        )
    assert collect_sorted_rows(components.groupBy("component_size").count()) == [
        (1, 3500),
        (1500, 1500),
        (2000, 2000),
        (2001, 2001),
    ]
    assert query_counts[0] < 100


@pytest.mark.parametrize("n_pages", [1000, 4000])
def test_prunes_boilerplate_pages_before_shuffling_shingle_sets(
    spark, monkeypatch, n_pages
):
    rng = random.Random(5)
    route_queries = token_groups._route_queries
    query_counts = []
    passages = [generate_text(rng, 40) for _ in range(60)]
    passage_sets = {frozenset(rng.sample(range(60), 6)) for _ in range(n_pages)}
    pages = [
        " ".join(passages[i] for i in rng.sample(sorted(passage_ids), 6))
        for passage_ids in passage_sets
    ]

    def count_queries(*args):
        routed = route_queries(*args)
        query_counts.append(routed.selectExpr("explode(queries)").count())
        return routed

    monkeypatch.setattr(token_groups, "_route_queries", count_queries)
    assert (
        find_similarity_components(make_docs_df(spark, list(enumerate(pages))))
        .filter("component_size > 1")
        .isEmpty()
    )
    assert query_counts[0] < n_pages / 20


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 100_000)
    short_text = generate_text(rng, 40)
    expected = [
        (1, None),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, "another text"),
        (None, short_text),
    ]
    docs = make_docs_df(
        spark,
        [
            *expected,
            (3, long_text),
            (4, apply_random_edits(rng, long_text, 900)),
            (None, long_text.upper()),
            (None, short_text),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)
