"""Tests that a large fit buckets its user effects so that scoring can join them without shuffling them."""

from unittest.mock import patch

import pytest

from starsift import session
from starsift.models.effects import fit_effects
from starsift.models.evaluation import effect_gains
from starsift.operators import joins
from starsift.session import settings
from tests.support import assert_tables_equal, make_movies_df, count_shuffled_rows

N_USERS = 10_000


@pytest.mark.parametrize(
    "user",
    ["id DIV 2", "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id DIV 2 END"],
)
def test_scoring_does_not_shuffle_bucketed_user_effects(spark, user):
    columns = (
        f"{user} AS user_id",
        "id % 3 AS movie_id",
        "double(1 + id % 7 / 2) AS rating",
        "id * 9000 AS ts",
    )
    ratings, probe_ratings = (
        spark.range(0, 2 * N_USERS, step).selectExpr(*columns) for step in (1, 37)
    )
    movies = make_movies_df(
        spark, [(0, "Tale (1999)", "Drama"), (1, "Saga (2001)", "Comedy")]
    )
    reference_model = fit_effects(ratings, movies, 0)
    rows_per_task = N_USERS // spark.sparkContext.defaultParallelism
    with patch.object(session, "ROWS_PER_TASK", rows_per_task), patch.object(
        joins, "ROWS_PER_TASK", 1000
    ):
        model = fit_effects(ratings, movies, 0)
    assert_tables_equal(
        model.coefficients().toArrow(), reference_model.coefficients().toArrow()
    )
    assert not spark.catalog.listTables(pattern="starsift_*")

    expected = effect_gains(
        reference_model.predict(probe_ratings, movies), reference_model
    ).toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        gains = effect_gains(model.predict(probe_ratings, movies), model)
        assert (
            count_shuffled_rows(
                spark, lambda: assert_tables_equal(gains.toArrow(), expected)
            )
            < N_USERS / 5
        )
