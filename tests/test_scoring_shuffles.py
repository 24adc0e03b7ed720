"""Tests for shuffle size during scoring when the user effects are too large to broadcast."""

from starsift.models.effects import fit_effects
from starsift.session import settings
from starsift.sources.scratch import materialize
from tests.support import collect_stage_metrics


def test_scoring_does_not_shuffle_genre_strings_or_movie_effects(spark):
    movies = spark.range(200).selectExpr(
        "id AS movie_id", "'Tale (1999)' AS title", "md5(string(id)) AS genres"
    )
    columns = (
        "xxhash64(id) AS user_id",
        "pmod(xxhash64(id, 1), 200) AS movie_id",
        "1 + 4 * rand(1) AS rating",
        "0L ts",
    )
    ratings = materialize(spark.range(20_000).selectExpr(*columns))
    model = fit_effects(ratings, movies)

    def measure_shuffle_bytes(*extra_columns):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
            scored_df = model.predict(ratings, movies).select(
                *ratings.columns, "rating_year", "b_user", *extra_columns
            )
            return sum(
                stage.shuffleWriteBytes()
                for stage in collect_stage_metrics(spark, scored_df.toArrow)
            )

    assert (
        measure_shuffle_bytes("genres", "prediction") < 1.15 * measure_shuffle_bytes()
    )
