"""Tests for comparing a model's coefficients with those of a previous version."""

from dataclasses import replace

from starsift.models.effects import fit_effects
from starsift.operators.joins import equi_join
from starsift.plans.maintenance import refresh_model
from tests.support import (
    assert_tables_equal,
    make_movies_df,
    make_ratings_df,
    collect_stage_metrics,
)

MOVIES = [(1, "Tale (1999)", "Drama"), (2, "Untitled", None)]


def join_on_string_levels(new_model, old_model):
    old_coefficients = old_model.coefficients().selectExpr(
        "effect", "level", "coef AS old_coef"
    )
    return equi_join(
        new_model.coefficients(),
        old_coefficients,
        ["effect", "level"],
        "left",
        null_safe=True,
    )


def test_refresh_joins_levels_without_shuffling_them_as_strings(
    spark, tmp_path, no_broadcast
):
    columns = (
        "xxhash64(id) AS user_id",
        "id % 3 AS movie_id",
        "double(1 + id % 7 / 2) AS rating",
        "0L AS ts",
    )
    history = spark.range(5000).selectExpr(*columns)
    feed = spark.range(4900, 5100).selectExpr("id event_id", *columns)
    movies = make_movies_df(spark, MOVIES)
    path = str(tmp_path)
    results = []
    old_model = fit_effects(history, movies).save(spark, path)
    changes = refresh_model(path, history, feed, movies)

    def measure_shuffle_bytes(df):
        return sum(
            stage.shuffleWriteBytes()
            for stage in collect_stage_metrics(
                spark, lambda: results.append(df.toArrow())
            )
        )

    assert measure_shuffle_bytes(changes) < 0.7 * measure_shuffle_bytes(
        join_on_string_levels(old_model.load(spark, path), old_model)
    )
    assert_tables_equal(*results)


def test_comparison_matches_null_levels_and_has_no_old_coef_for_new_levels_or_effects(
    spark,
):
    rows = [(1, 1, 4.0, None), (None, 2, 2.0, 0), (2, None, 3.5, 0)]
    movies = make_movies_df(spark, MOVIES)
    old_model, new_model = (
        fit_effects(make_ratings_df(spark, train_rows), movies)
        for train_rows in (rows, [*rows, (3, 3, 1.0, 10**9)])
    )
    old_model = replace(
        old_model,
        effects={
            name: table
            for name, table in old_model.effects.items()
            if name != "rating_year"
        },
    )
    assert_tables_equal(
        new_model.compared_with(old_model).toArrow(),
        join_on_string_levels(new_model, old_model).toArrow(),
    )
