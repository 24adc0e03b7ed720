"""Tests for shuffle behavior during scoring when the movie catalog is too large to broadcast."""

import pytest

from starsift.models.effects import fit_effects
from starsift.models.evaluation import nested_model_errors
from starsift.session import settings
from starsift.sources.scratch import materialize
from tests.support import assert_tables_equal, get_executed_plan, count_shuffled_rows

N_RATINGS = 100_000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


@pytest.fixture(scope="module")
def fitted(spark):
    """Fit a model where 19 movies have 95% of the ratings. Some movies are missing from the catalog, and some are unrated."""
    movies = materialize(
        spark.range(5, 4000).selectExpr(
            "id movie_id", "'Tale (1999)' title", "string(id % 9) genres"
        )
    )
    key_exprs = "id % 101 AS user_id", "IF(id % 20 = 0, id % 3001, id % 20) AS movie_id"
    ratings = materialize(
        spark.range(N_RATINGS).selectExpr(
            *key_exprs, "double(1 + id % 7 / 2) AS rating", "id AS ts"
        )
    )
    return fit_effects(ratings, movies), ratings, movies


def test_catalog_join_shuffles_only_rows_for_rare_movies(spark, fitted):
    model, ratings, movies = fitted
    expected = nested_model_errors(model.predict(ratings, movies), model).toArrow()

    def score_and_verify():
        assert_tables_equal(
            nested_model_errors(model.predict(ratings, movies), model).toArrow(),
            expected,
        )

    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert count_shuffled_rows(spark, score_and_verify) < N_RATINGS / 4


def test_scoring_salts_hot_movie_key_unseen_in_training(spark, fitted):
    model, _, movies = fitted
    movie_id_expr = (
        "CASE WHEN id = 1 THEN NULL WHEN id < 4100 THEN id ELSE 3500 END AS movie_id"
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id % 103 AS user_id", movie_id_expr, "id AS ts"
    )
    expected = model.predict(skewed_df, movies).toArrow()
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        scored_df = model.predict(skewed_df, movies)
        assert "_salt" in get_executed_plan(scored_df)
        assert_tables_equal(scored_df.toArrow(), expected)
