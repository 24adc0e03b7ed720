"""Exploratory queries on the rating history: enrichment, profiling, rankings, distributions and approximations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starsift.functions.expressions import named_exprs
from starsift.operators import features, profile, sketches
from starsift.operators.aggregates import (
    STAT_COLUMNS,
    movie_rating_stats,
    genre_rating_stats,
    rating_stats,
)
from starsift.operators.components import find_rating_components
from starsift.operators.distributions import histogram
from starsift.operators.ranking import rank_all
from starsift.plans import exploration
from starsift.sources.outputs import new_output_path
from starsift.sources.scratch import materialize
from starsift.sources.snapshots import publish
from starsift.sources.tables import read_table, read_valid_ratings


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres, release year and rating year to all ratings, including invalid ones."""
    return features.enrich_with_movies(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def primary_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings, including invalid ones, of movies in the four common genres, labelled by primary genre."""
    return features.label_primary_genre(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's count, null count, min, max, mean and exact quartiles over all rows."""
    return profile.summarize_ratings(
        *_load_unfiltered_ratings_and_movie_stats(spark, data_dir)
    )


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max rating, release year and rating year over all rows, to detect implausible values."""
    return profile.compute_value_ranges(
        *_load_unfiltered_ratings_and_movie_stats(spark, data_dir)
    )


def shape_and_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, columns, and distinct users, movies and genre combinations over all rows."""
    ratings, movie_stats = _load_unfiltered_ratings_and_movie_stats(spark, data_dir)
    return profile.shape(movie_stats, rating_stats(ratings, "user_id"))


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on all rows, then publish and return the failure count for each check."""
    audit = profile.run_quality_checks(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )
    return publish(spark, new_output_path(spark, "audit"), audit=audit).table("audit")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full exploration report and return its table of counts and means for every grouping."""
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return exploration.publish_exploration_report(
        ratings, movies, new_output_path(spark, "report")
    ).table("group_statistics")


def earliest_and_latest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest and ten latest releases among rated movies."""
    return exploration.release_extremes(_load_movie_stats(spark, data_dir))


def top_movies_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated movies with their titles and mean ratings."""
    return exploration.most_rated_movies(
        _load_stats_by(spark, data_dir, "movie_id"),
        read_table(spark, data_dir, "movies"),
    )


def top_genre_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated genre combinations with their mean ratings."""
    return exploration.most_rated_genre_combinations(_load_movie_stats(spark, data_dir))


def movies_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by mean rating, with no minimum rating count."""
    return rank_all(
        materialize(_load_stats_by(spark, data_dir, "movie_id")),
        [desc("avg_rating"), "movie_id"],
    )


def users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count."""
    return rank_all(_load_stats_by(spark, data_dir, "user_id"), [desc("n"), "user_id"])


def release_years_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all release years by mean rating."""
    return exploration.rank_release_years(_load_movie_stats(spark, data_dir))


def rating_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per rating year (UTC)."""
    return exploration.stats_by_rating_year(read_valid_ratings(spark, data_dir))


def rated_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rated movie with its title, release year (also as a chart label), rating count and mean."""
    label_exprs = named_exprs(year_label="string(release_year)")
    return _load_movie_stats(spark, data_dir).select(
        "movie_id", "title", "release_year", *label_exprs, *STAT_COLUMNS
    )


def primary_genre_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean of each movie in the four common genres, labelled by primary genre."""
    return exploration.movies_by_primary_genre(_load_movie_stats(spark, data_dir))


def single_genre_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean of each movie whose only genre is one of the four common genres."""
    return exploration.movies_by_single_genre(_load_movie_stats(spark, data_dir))


def genre_combo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per genre combination."""
    return exploration.genre_combination_stats(_load_movie_stats(spark, data_dir))


def genre_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each individual genre's rating count, distinct user count and mean, per rating year and overall."""
    return genre_rating_stats(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def hist_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram of rating values."""
    return histogram(
        read_valid_ratings(spark, data_dir), "rating", exploration.RATING_BINS
    )


def hist_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of rating counts per movie."""
    return histogram(
        _load_stats_by(spark, data_dir, "movie_id"), "n", exploration.COUNT_BINS
    )


def hist_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of rating counts per user."""
    return histogram(
        _load_stats_by(spark, data_dir, "user_id"), "n", exploration.COUNT_BINS
    )


def box_rating_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of per-movie mean ratings by release year."""
    return exploration.rating_box_by_release_year(
        _materialize_movie_stats(spark, data_dir)
    ).statistics()


def box_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of per-movie mean ratings by primary genre."""
    return exploration.rating_box_by_genre(
        _materialize_movie_stats(spark, data_dir)
    ).statistics()


def box_count_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of per-movie rating counts by primary genre."""
    return exploration.count_box_by_genre(
        _materialize_movie_stats(spark, data_dir)
    ).statistics()


def box_rating_by_single_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of mean ratings for single-genre movies in each common genre."""
    return exploration.rating_box_by_single_genre(
        _materialize_movie_stats(spark, data_dir)
    ).statistics()


def box_outlier_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose mean rating falls outside the box-plot whiskers of their primary genre."""
    return exploration.rating_box_by_genre(
        _materialize_movie_stats(spark, data_dir)
    ).outliers()


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. Effects are not comparable across components."""
    return find_rating_components(read_valid_ratings(spark, data_dir))


def approx_table_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of every rating column over all rows, for when exact quartiles are too expensive."""
    return sketches.approx_column_quartiles(read_table(spark, data_dir, "ratings"))


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct user and movie counts, both per rating year and cumulatively."""
    return sketches.approx_distinct_counts_by_year(read_valid_ratings(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ten most-rated movies without computing a count for every movie."""
    return sketches.approx_most_frequent(
        read_valid_ratings(spark, data_dir), "movie_id"
    )


def approx_box_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of per-movie mean ratings by release year."""
    return sketches.approx_group_quartiles(
        _load_movie_stats(spark, data_dir), "release_year", "avg_rating"
    )


def _load_stats_by(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return rating_stats(read_valid_ratings(spark, data_dir), key).select(
        key, *STAT_COLUMNS
    )


def _load_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_stats(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def _materialize_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_load_movie_stats(spark, data_dir).drop("title", "total"))


def _load_unfiltered_ratings_and_movie_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ratings = read_table(spark, data_dir, "ratings")
    return ratings, movie_rating_stats(ratings, read_table(spark, data_dir, "movies"))
