import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from starsift.llm.quality import (
    N_CUTOFF_LEVELS,
    RULES,
    QualityRule,
    binomial_cdf_sql,
    calibrate_cutoffs,
    apply_quality_rules,
    filter_quality_documents,
    measure,
)
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import make_df, get_executed_plan, collect_sorted_rows


def exact_binomial_cdf(k, n, p):
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def brute_force_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "A ", "\n", "\r", "#<", "é"], k=rng.randrange(40))
        )
        for _ in range(200)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            "a a a",
            "a a a a",
            generate_text(rng, 100_000),
            "same line\n" * 50_000,
        ]
    )
    actual = Counter(
        (row.doc_id, *row.signals[:5])
        for row in measure(make_docs_df(spark, rows), "a.b").collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_signals(text)) for doc_id, text in rows
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = make_df(
        spark, [(0, 0), (0, 59), (3, 200), (10, 10), (40, 1500)], "k bigint, n bigint"
    )
    for k, n, actual in cases.selectExpr(
        "k", "n", binomial_cdf_sql("k", "n", 0.05)
    ).collect():
        assert actual == pytest.approx(
            exact_binomial_cdf(k, n, Fraction(1, 20)), rel=1e-9
        )
    assert spark.sql(f"SELECT {binomial_cdf_sql('50000', '1000000', 0.05)}").first()[
        0
    ] == pytest.approx(0.5, abs=0.01)


def test_calibration_selects_best_cutoff_per_stratum_within_false_rejection_bound(
    spark,
):
    """Noise is uniform on [0, 100] for good documents and [60, 130] for the bad majority, which favors a low cutoff."""
    rng = random.Random(2)
    rule = QualityRule("noise", "signals.noise", 120, 60)
    sizes = {"large": 3000, None: 150, "tiny": 20}
    samples = [
        (stratum, quality)
        for stratum, n in sizes.items()
        for quality in (1, 0, 0)
        for _ in range(n)
    ]
    rows = [
        (i, *sample, rng.uniform(0, 100) if sample[1] else rng.uniform(60, 130))
        for i, sample in enumerate(samples)
    ]
    labels = make_df(
        spark, rows, "doc_id bigint, stratum string, quality int, noise double"
    )
    signals_df = labels.selectExpr(
        "doc_id",
        "stratum",
        "struct(noise, 99 AS n_words, 0 AS n_repeat_words) AS signals",
    )
    cutoffs = calibrate_cutoffs(
        signals_df.union(signals_df),
        labels,
        [rule],
        max_false_rejection=0.15,
        confidence=0.9,
    )

    expected = {}
    for stratum, n in sizes.items():
        for cutoff in rule.ladder():
            k = sum(row[1:3] == (stratum, 1) and row[3] > cutoff for row in rows)
            if k < 0.15 * n and exact_binomial_cdf(k, n, Fraction(3, 20)) <= 0.1 / (
                2 * len(sizes)
            ):
                expected[stratum] = cutoff
    assert {row.stratum: row.cutoffs.noise for row in cutoffs.collect()} == expected
    assert 85 <= expected["large"] < expected[None] and "tiny" not in expected
    kept_ids = {
        row.doc_id
        for row in apply_quality_rules(signals_df, cutoffs, [rule])
        .where("kept")
        .collect()
    }
    assert kept_ids == {
        doc_id
        for doc_id, stratum, _, noise in rows
        if noise <= expected.get(stratum, math.inf)
    }


def test_default_rules_match_exhaustive_grid_search(spark):
    rng = random.Random(4)
    cutoff_grids = [rule.ladder() for rule in RULES]
    corruptions = [
        str,
        "{}#".format,
        "{}123".format,
        str.upper,
        lambda word: word * 4,
        lambda word: word[0],
        "\nx\n".format,
    ]

    def generate_corrupted_text(rate):
        corrupt = rng.choice(corruptions)
        return " ".join(
            corrupt(word) if rng.random() < rate else word
            for word in generate_text(rng, 80).split(" ")
        )

    def compute_metrics(text):
        n_words, n_chars, n_symbols, n_dup_lines, n_repeated = brute_force_signals(text)
        characters = "".join(split_words(text))
        n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
        char_ratios = (
            sum(map(str.isupper, characters)) / n_chars,
            sum(not c.isalpha() for c in characters) / n_chars,
        )
        length_ratios = n_chars / n_words, n_words / n_chars
        return (
            n_symbols / n_words,
            n_dup_lines / n_lines,
            n_repeated / n_words,
            *length_ratios,
            *char_ratios,
        )

    docs = [
        (i, generate_corrupted_text(rng.random() ** (40 if i % 3 else 1)), "en")
        for i in range(1500)
    ]
    metrics_by_id = {
        i: metrics
        for i, text, _ in docs
        if (metrics := compute_metrics(text))[2] <= 0.5
    }
    good_ids = {i for i in metrics_by_id if i % 3}
    candidates = []
    for level, skipped_rule in product(range(N_CUTOFF_LEVELS), range(-1, len(RULES))):
        cutoffs = [
            math.inf if rule == skipped_rule else grid[level]
            for rule, grid in enumerate(cutoff_grids)
        ]
        rejected_ids = {
            i
            for i, metrics in metrics_by_id.items()
            if any(map(float.__gt__, metrics, cutoffs))
        }
        k = len(rejected_ids & good_ids)
        if k < 0.05 * len(good_ids) and exact_binomial_cdf(
            k, len(good_ids), Fraction(1, 20)
        ) <= 0.05 / (len(RULES) + 1):
            candidates.append(
                (k - len(rejected_ids - good_ids), k, level, skipped_rule, rejected_ids)
            )
    assert 0 < len(candidates) < N_CUTOFF_LEVELS * (len(RULES) + 1)

    labels = make_df(
        spark, [(i, int(i % 3 > 0)) for i in range(1500)], "doc_id bigint, quality int"
    )
    filtered_df = filter_quality_documents(
        make_docs_df(spark, docs, "doc_id bigint, text string, lang string"), labels
    )
    assert {row.doc_id for row in filtered_df.collect()} == set(metrics_by_id) - min(
        candidates
    )[-1]


def test_drops_low_quality_documents_and_skips_unsuitable_rule_per_stratum(spark):
    rng = random.Random(3)

    def generate_table_text():
        return " | ".join(generate_text(rng, 70, per_line=4).split("\n"))

    def generate_mixed_case_text():
        return re.sub("[aeo]", lambda match: match[0].upper(), generate_table_text())

    good_docs = [
        *((generate_text(rng, 70), None) for _ in range(150)),
        *((generate_table_text(), "tables") for _ in range(150)),
    ]
    bad_docs = [
        *((generate_table_text(), None) for _ in range(20)),
        *((generate_mixed_case_text(), "tables") for _ in range(20)),
    ]
    rows = [(i, *doc) for i, doc in enumerate(good_docs + bad_docs)]
    labels = [(i, int(i < len(good_docs))) for i in range(len(rows)) if i % 10] + [
        (1, 0),
        (2, None),
        (None, 0),
    ]
    kept_rows = [
        *rows[: len(good_docs)],
        rows[0],
        (None, generate_text(rng, 50), "unlabelled"),
    ]
    rejected_rows = [
        *rows[len(good_docs) :],
        (500, None, None),
        (501, generate_text(rng, 49), None),
        (502, "a b c " * 30, "unlabelled"),
    ]

    docs = make_docs_df(
        spark, kept_rows + rejected_rows, "doc_id bigint, text string, lang string"
    )
    filtered_df = filter_quality_documents(
        docs, make_df(spark, labels, "doc_id bigint, quality int")
    )
    assert filtered_df.dtypes == docs.dtypes
    assert get_executed_plan(filtered_df).count(
        "regexp_replace"
    ) == 1 and not re.search("Python|Pandas|Arrow", get_executed_plan(filtered_df))
    assert Counter(row[:3] for row in collect_sorted_rows(filtered_df)) == Counter(
        kept_rows
    )
