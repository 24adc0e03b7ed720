"""Tests for the materialized per-movie aggregates, whose size determines how many ratings a fit shuffles twice."""

from starsift.models.effects import fit_effects, aggregate_by_movie
from starsift.models.evaluation import error_by_coverage
from starsift.session import settings
from starsift.sources.scratch import materialize
from starsift.sources.sizes import estimate_size_bytes
from tests.support import assert_tables_equal, make_movies_df, count_shuffled_rows

N_RATINGS = 60_000


def test_fit_shuffles_ratings_at_most_once_when_movie_aggregates_are_broadcastable(
    spark,
):
    columns = (
        "id % 101 AS user_id",
        "id DIV 20 AS movie_id",
        "1 + 4 * rand(1) AS rating",
        "0L AS ts",
    )
    ratings = materialize(spark.range(N_RATINGS).selectExpr(*columns))
    exam_ratings = materialize(spark.range(0, 2 * N_RATINGS, 99).selectExpr(*columns))
    movies = make_movies_df(spark, [(0, "Tale (1999)", "Drama")])
    movie_aggregates = materialize(
        aggregate_by_movie(ratings, movies).select(
            "movie_id", "n", "total", "genres", "release_year"
        )
    )
    models = [fit_effects(ratings, movies)]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                int(1.05 * estimate_size_bytes(movie_aggregates))
            )
        },
    ):
        assert (
            count_shuffled_rows(
                spark, lambda: models.append(fit_effects(ratings, movies))
            )
            < 1.2 * N_RATINGS
        )
    assert_tables_equal(
        *[
            error_by_coverage(model.predict(exam_ratings, movies), model).toArrow()
            for model in models
        ]
    )
