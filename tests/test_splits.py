import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException

from starsift.operators.sampling import Strata, mark_stratified_sample, sample
from starsift.operators.splits import filter_warm_start_rows
from starsift.queries import splitting
from starsift.queries.loading_sql import INGESTED_FACTS
from starsift.sources.tables import read_valid_ratings
from tests.support import make_df, make_ratings_df, collect_sorted_rows, run_sql


def assert_stratified(rows, is_sampled, fraction):
    """Assert that strata match NumPy's quantiles and that each stratum has exactly the expected sample size."""
    bin_edges = np.unique(
        np.quantile([row.rating for row in rows] or [0], [0, 0.25, 0.5, 0.75, 1])
    )
    assert all(
        row.stratum == max(np.searchsorted(bin_edges, row.rating), 1) for row in rows
    )
    expected_sizes = {
        stratum: math.ceil(n * fraction)
        for stratum, n in Counter(row.stratum for row in rows).items()
    }
    assert Counter(row.stratum for row in rows if is_sampled(row)) == expected_sizes


def assert_split_assignment(
    rows, is_sampled, train_label, holdout_label, cold_start_label
):
    train_users, train_movies = (
        {row[key] for row in rows if not is_sampled(row)}
        for key in ("user_id", "movie_id")
    )
    for row in rows:
        is_warm_start = row.user_id in train_users and row.movie_id in train_movies
        assert row.part == (
            (holdout_label if is_warm_start else cold_start_label)
            if is_sampled(row)
            else train_label
        )


def test_holdout_split_returns_cold_start_rows_to_dev(spark, any_dir):
    rows = splitting.holdout_split(spark, any_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        collect_sorted_rows(read_valid_ratings(spark, any_dir))
    )
    assert_stratified(rows, lambda row: row.drawn, Fraction(1, 10))
    assert_split_assignment(rows, lambda row: row.drawn, "dev", "holdout", "dev")
    sampled_rows = collect_sorted_rows(splitting.stratified_sample(spark, any_dir))
    assert Counter(sampled_rows) == Counter(row[:5] for row in rows if row.drawn)


def test_validation_split_drops_cold_start_rows(spark, any_dir, no_broadcast):
    rows = splitting.validation_split(spark, any_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        collect_sorted_rows(read_valid_ratings(spark, any_dir))
    )
    assert_stratified(rows, lambda row: row.part != "train", Fraction(1, 5))
    assert_split_assignment(
        rows, lambda row: row.part != "train", "train", "validation", "dropped"
    )


def test_dev_and_holdout_sets_contain_all_ingested_ratings(spark, awkward_dir):
    rows = splitting.prepare_dev_holdout(spark, awkward_dir).collect()
    ingested_facts = run_sql(INGESTED_FACTS, awkward_dir).to_pylist()
    assert Counter(row[:6] for row in rows) == Counter(
        tuple(fact.values())[:6] for fact in ingested_facts
    )
    assert_stratified(rows, lambda row: row.drawn, Fraction(1, 10))
    assert_split_assignment(rows, lambda row: row.drawn, "dev", "holdout", "dev")


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark, data_dir):
    ratings = read_valid_ratings(spark, data_dir)
    sampled_rows = collect_sorted_rows(sample(ratings, 0.1, seed=1))
    assert (
        collect_sorted_rows(
            sample(ratings.repartition(5).sortWithinPartitions("ts"), 0.1, seed=1)
        )
        == sampled_rows
    )
    other_seed_rows = collect_sorted_rows(sample(ratings, 0.1, seed=2))
    assert len(other_seed_rows) == len(sampled_rows)
    assert len(set(other_seed_rows) & set(sampled_rows)) == pytest.approx(
        0.1 * len(sampled_rows), rel=0.4
    )


def test_sample_is_unbiased_across_users_and_treats_duplicates_as_separate_rows(spark):
    """User 0 has 60,000 identical rows, and ten other users have 12,000 distinct rows each."""
    columns = [
        "IF(id % 3 = 0, 0, id % 10 + 1) AS user_id",
        "sign(id % 3) * id AS ts",
        "4D AS rating",
    ]
    ratings = spark.range(180_000).selectExpr(columns)
    counts_by_user = dict(
        sample(ratings, 0.1, seed=1).groupBy("user_id").count().collect()
    )
    assert sum(counts_by_user.values()) == 18_000
    assert counts_by_user == pytest.approx(
        {0: 6000} | dict.fromkeys(range(1, 11), 1200), rel=0.1
    )


def test_remaining_rows_can_be_sampled_with_same_seed(spark):
    ratings = spark.range(100_000).selectExpr("id", "4D AS rating")
    remaining_df = (
        mark_stratified_sample(ratings, 0.5, seed=1)
        .filter("NOT drawn")
        .select("id", "rating")
    )
    assert sample(remaining_df, 0.2, seed=1).count() == 10_000


@pytest.mark.parametrize("share, expected", [(0.07, 7), (0.001, 1), (1, 100)])
def test_sample_sizes_use_exact_fractions(spark, share, expected):
    assert (
        sample(spark.range(100).selectExpr("id", "3D AS rating"), share, seed=1).count()
        == expected
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        (
            [half_stars / 2 for half_stars in range(1, 11)] * 2,
            [(1, 0.5, 1.5, 6), (2, 1.5, 2.75, 4), (3, 2.75, 4, 6), (4, 4, 5, 4)],
        ),
        ([1, 5], [(1, 1, 2, 1), (2, 2, 3, 0), (3, 3, 4, 0), (4, 4, 5, 1)]),
        ([3, 3, 3], [(1, 3, 3, 3)]),
    ],
    ids=["even", "empty strata", "constant"],
)
def test_strata_bounds_and_counts(spark, values, expected):
    ratings = make_df(spark, [(value,) for value in values], "rating double")
    assert collect_sorted_rows(Strata(ratings).table()) == expected
    assert sample(ratings, 0.2, seed=1).count() == sum(
        math.ceil(n / 5) for *_, n in expected
    )


def test_stratified_sample_rejects_null_rating(spark):
    with pytest.raises((PySparkException, ValueError), match="finite number"):
        mark_stratified_sample(
            make_df(spark, [(1.0,), (None,)], "rating double"), 0.5, seed=1
        )


def test_warm_start_filter_checks_user_and_movie_independently(spark, either_join):
    train_df = make_ratings_df(
        spark, [(1, 10, 4.0, 0), (2, 20, 4.0, 0), (2, 20, 4.0, 0)]
    )
    holdout_df = make_ratings_df(
        spark,
        [(1, 20, 3.0, None), (1, 20, 3.0, None), (3, 20, 3.0, 0), (1, 30, 3.0, 0)],
    )
    assert (
        collect_sorted_rows(filter_warm_start_rows(holdout_df, train_df))
        == [(1, 20, 3.0, None)] * 2
    )
