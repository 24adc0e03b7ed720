"""Scalability tests for shuffle volume, materialized data size and per-task load."""

from unittest.mock import patch

import pytest

from starsift import session
from starsift.models import trials
from starsift.models.variance import estimate_shrinkage
from starsift.operators.aggregates import genre_rating_stats
from starsift.operators.sampling import mark_stratified_sample
from starsift.queries import modeling
from starsift.sources.scratch import materialize
from tests import datasets
from tests.support import (
    assert_tables_equal,
    count_shuffled_rows,
    collect_stage_metrics,
)

N_RATINGS = 20_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate ratings for 200 users and 20 movies, with unique timestamps spanning 13 years."""
    key_exprs = "id DIV 100 AS user_id", "id % 20 AS movie_id"
    return materialize(
        spark.range(N_RATINGS).selectExpr(
            *key_exprs, "1 + id % 20 / 8 + id % 3 / 2 rating", "id * 20000 ts"
        )
    )


@pytest.fixture(scope="module")
def movies(spark):
    return spark.range(20).selectExpr(
        "id AS movie_id", "'Tale (1999)' AS title", "concat('Drama|', id % 4) AS genres"
    )


def get_max_stage_tasks(spark, action):
    """Run ``action`` with a target of 1/40 of the ratings per task and return the largest task count of any stage."""
    with patch.object(session, "ROWS_PER_TASK", N_RATINGS // 40):
        return max(stage.numTasks() for stage in collect_stage_metrics(spark, action))


def test_genre_rating_stats_bounds_rows_per_task(spark, ratings, movies):
    assert (
        get_max_stage_tasks(
            spark, lambda: genre_rating_stats(ratings, movies).collect()
        )
        >= 40
    )


def test_user_variance_estimation_bounds_rows_per_task(spark, ratings):
    assert (
        get_max_stage_tasks(spark, lambda: estimate_shrinkage(ratings).collect()) >= 40
    )


@pytest.fixture(scope="module")
def folder(ratings, movies, tmp_path_factory):
    rating_rows, movie_rows = (
        [tuple(row) for row in df.collect()] for df in (ratings, movies)
    )
    tables = {
        "ratings": rating_rows,
        "probe_ratings": rating_rows[::99],
        "exam_ratings": rating_rows[::101],
        "movies": movie_rows,
    }
    return datasets.write_tables(tmp_path_factory.mktemp("growth"), tables)


def test_shrinkage_comparison_shares_ratings_shuffle_across_fits(
    spark, folder, no_broadcast
):
    assert (
        count_shuffled_rows(
            spark, lambda: modeling.error_by_support(spark, folder).collect()
        )
        < 2.5 * N_RATINGS
    )


def test_extra_splits_do_not_replicate_movie_totals_to_more_buckets(ratings, movies):
    sliced_df = ratings.selectExpr("*", "int(user_id % 12) AS slice")
    splits = [
        trials.Split(tuple(range(test_slice)), test_slice)
        for test_slice in range(1, 12)
    ]
    with patch.object(trials, "VALUES_PER_BUCKET", 1000):
        single_split_count, multi_split_count = (
            trials.Experiment(sliced_df, movies, subset)._bucket_movies.count()
            for subset in (splits[:1], splits)
        )
    assert single_split_count == multi_split_count


def test_stratified_sample_materializes_rows_without_hashes(spark, ratings):
    def count_output_bytes(action):
        return sum(
            stage.outputBytes() for stage in collect_stage_metrics(spark, action)
        )

    assert (
        count_output_bytes(lambda: mark_stratified_sample(ratings, 0.2, seed=1))
        < count_output_bytes(lambda: materialize(ratings)) + 4 * N_RATINGS
    )


def test_high_genre_cardinality_reduces_trial_batch_size_without_changing_errors(
    ratings, movies
):
    experiment = trials.Experiment.holdout(
        ratings.filter("ts < 3e8"), ratings.filter("ts % 7 = 0"), movies
    )
    expected = experiment.errors([1, 2, 3]).toArrow()
    patcher = patch.object(
        experiment, "_total_buckets", wraps=experiment._total_buckets
    )
    with patch.object(trials, "VALUES_PER_BUCKET", 16), patcher as spy:
        assert_tables_equal(experiment.errors([1, 2, 3]).toArrow(), expected)
    assert [len(call.args[0]) for call in spy.call_args_list] == [2, 1]
