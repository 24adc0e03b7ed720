import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import line_dedup
from starsift.llm.arrays import hash_strings
from starsift.llm.bloom import BloomFilter
from starsift.llm.line_dedup import dedup_lines, find_duplicate_candidates
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_docs_df,
    ascii_lower,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_counts = Counter(
        key
        for _, text in rows
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize(
    "limits",
    [{"lines_per_shard": 50}, {"max_filter_bytes": 8, "max_broadcast_keys": 0}],
    ids=str,
)
def test_dedup_is_exact_regardless_of_bloom_filter_size(spark, limits):
    rng = random.Random(1)
    boilerplate = [
        "Menu",
        " menu\r",
        "MENU\x0b",
        "É",
        "é",
        "",
        "  ",
        *(f"notice {i}" for i in range(30)),
    ]
    texts = [
        "\n".join(
            rng.sample(
                [*rng.choices(boilerplate, k=3), *generate_text(rng, 30).split("\n")], 6
            )
        )
        for _ in range(60)
    ]
    rows = with_edge_case_rows([*texts, "only here\n" * 9, "menu\nkept\n" * 50_000])
    result = dedup_lines(
        make_docs_df(spark, rows).selectExpr("*", "'old' AS n_lines"), 4, **limits
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]
    assert Counter(
        collect_sorted_rows(result.select("doc_id", "text", "n_lines", "n_dropped"))
    ) == Counter(brute_force_line_dedup(rows, 4))


def test_keep_first_preserves_first_occurrence(spark, no_broadcast):
    rows = [(None, "a\nb"), (5, "A\nc\na"), (9, "b\na"), (7, "d")]
    deduplicated = dedup_lines(make_docs_df(spark, rows), 2, keep_first=True)
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        (None, ""),
        (5, "A\nc"),
        (7, "d"),
        (9, "b"),
    ]


@pytest.mark.parametrize(
    "n_docs, max_filter_bytes", [(20_000, 2**20), (20_000, 1000), (200_000, 1000)]
)
def test_candidates_cover_duplicates_with_few_false_positives_at_any_broadcast_limit(
    spark, n_docs, max_filter_bytes
):
    docs = spark.range(n_docs).selectExpr(
        "id AS doc_id", r"concat('own ', id, '\npair ', id DIV 2) AS text"
    )
    candidates = find_duplicate_candidates(docs, 9000, max_filter_bytes)
    counts_by_first_line = dict(
        candidates.selectExpr("numbers[0] n").groupBy("n").count().collect()
    )
    assert counts_by_first_line[1] == n_docs
    assert counts_by_first_line.get(0, 0) < 0.02 * n_docs


def test_final_pass_computes_digests_only_for_hash_matches(monkeypatch):
    common_lines = pa.array(["menu"])
    original_digests = line_dedup._digests
    digested_keys = []
    lookup = hash_strings(common_lines).view(np.int64), np.array(
        original_digests(common_lines), "S32"
    )
    monkeypatch.setattr(
        line_dedup,
        "_digests",
        lambda keys: digested_keys.extend(keys.to_pylist()) or original_digests(keys),
    )
    assert line_dedup._find_matching_lines(
        pa.array(["a\n Menu\nb", "c", None]), *lookup
    ).to_pylist() == [[1], None, None]
    assert digested_keys == ["menu"]


def test_folded_bloom_filter_has_no_false_negatives():
    added_hashes, absent_hashes = np.random.default_rng(1).integers(
        2**64, size=(2, 5000), dtype=np.uint64
    )
    original = BloomFilter.empty(2**20)
    original.add(added_hashes)
    folded = BloomFilter([original.folded(max_fill=0.3)])
    assert folded.words.nbytes < original.words.nbytes / 8
    assert folded.might_contain(added_hashes).all()
    assert folded.might_contain(absent_hashes).mean() < 0.02


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        dedup_lines(make_docs_df(spark, []), 1)
