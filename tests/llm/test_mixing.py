import re
from collections import Counter

import pytest
import xxhash

from starsift.llm.mixing import mix_sources, plan_mix, compute_targets, with_sizes
from starsift.llm.queries import source_mix
from tests.llm.corpora import make_docs_df, read_rows, split_words
from tests.support import make_df, get_executed_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0.01, [5, 2, 1, 0, 0, 2]),
        (1.2, [20, 280, 400, 0, 0, 500]),
        (9, [20, 280, 1000, 0, 0, 500]),
    ],
)
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    spark, budget, expected
):
    sources = [
        (0, 10, 5.0),
        (1, 140, 2.0),
        (2, 500, 1.0),
        (3, 0, 5.0),
        (4, 100, None),
        (5, 250, 2.0),
    ]
    targets = compute_targets(
        make_df(spark, sources, "source int, source_size bigint, weight double"), budget
    )
    assert [row.target for row in sorted(targets.collect())] == pytest.approx(expected)


def test_assigns_default_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "\N{FULLWIDTH DIGIT ONE}", "\N{FILM FRAMES}", None]
    docs = make_docs_df(
        spark, [(None, "some more words", source) for source in sources], SCHEMA
    )
    assert {
        row.source: row.weight for row in plan_mix(with_sizes(docs)).collect()
    } == dict(zip(sources, [5, 2, 1] * 2))


def test_mix_meets_targets_regardless_of_partitioning(spark, no_broadcast):
    columns = [
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "array('a', 'b', NULL)[int(id % 3)] AS source",
    ]
    docs = spark.range(42_000).selectExpr(*columns)
    mixed = mix_sources(docs)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(mixed))
    rows = collect_sorted_rows(mixed)
    assert rows == collect_sorted_rows(mix_sources(docs.repartition(5)))

    word_counts = Counter()
    copy_counts = {"a": set(), "b": set(), None: set()}
    for (doc_id, _, source), n in Counter(rows).items():
        word_counts[source] += n * (doc_id % 7)
        copy_counts[source].add(n)
    assert word_counts == pytest.approx(
        {"a": 84_000, "b": 70_000, None: 35_000}, rel=0.015
    )
    assert copy_counts == {"a": {2}, "b": {1, 2}, None: {1}}


def test_explicit_weights_upsample_edge_case_rows_unchanged(spark):
    eligible_rows = [
        (None, None, None),
        (1, "long " * 100_000, None),
        (2, "twice", None),
        (2, "twice", None),
    ]
    docs = make_docs_df(
        spark, [*eligible_rows, (3, "no weight", "other"), (4, "", "wordless")], SCHEMA
    )
    weights = make_df(
        spark, [(None, 1.0), ("wordless", 1.0)], "source string, weight double"
    )
    mixed = mix_sources(docs, weights, budget=5, max_epochs=3)
    assert mixed.dtypes == docs.dtypes
    assert Counter(row[:3] for row in mixed.collect()) == Counter(eligible_rows * 3)


def brute_force_mix(docs):
    totals = Counter()
    for doc in docs:
        totals[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        scale = (1.5 * totals.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 2 * totals[source]
            for source in weights
            if scale * weights[source] > 2 * totals[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    for doc in docs:
        doc_id, source, size, row_hash = (
            doc["doc_id"],
            doc["source"],
            len(split_words(doc["text"])),
            42,
        )
        # Spark hashes values in order, using the previous hash as the next seed, and skips nulls.
        encoded_source = [] if source is None else [source.encode()]
        for value in (
            bytes(4),
            doc_id.to_bytes(8, "little"),
            *encoded_source,
            size.to_bytes(8, "little"),
        ):
            row_hash = xxhash.xxh64_intdigest(value, row_hash)
        full_epochs, fraction = divmod(targets[source] / (totals[source] or 1), 1)
        n_copies = int(full_epochs) + ((row_hash >> 11) / 2**53 < fraction)
        yield doc_id, size, totals[source], pytest.approx(
            targets[source]
        ), size * n_copies, n_copies


@pytest.mark.parametrize("corpus", ["data_dir", "awkward_corpus"])
def test_targets_and_sampling_match_python_reference(spark, request, corpus):
    folder = request.getfixturevalue(corpus)
    assert collect_sorted_rows(source_mix(spark, folder)) == sorted(
        brute_force_mix(read_rows(folder))
    )
