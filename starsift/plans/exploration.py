"""Exploratory analysis of the rating history: summary and chart tables, and a job that writes them all.

Most tables are derived from ``movie_stats``, the output of ``movie_rating_stats``.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from starsift.functions.expressions import named_exprs
from starsift.functions.movies import primary_genre, single_genre
from starsift.operators import profile
from starsift.operators.aggregates import (
    STAT_COLUMNS,
    movie_rating_stats,
    rating_stats,
    roll_up_stats,
)
from starsift.operators.distributions import BoxPlot, histogram
from starsift.operators.features import with_rating_year
from starsift.operators.joins import prefilter_by_keys
from starsift.operators.ranking import TOP_K, top_k
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize
from starsift.sources.snapshots import SnapshotDraft, Snapshot, publishing

RATING_BINS = 10
COUNT_BINS = 100


def movies_by_primary_genre(movie_stats: DataFrame) -> DataFrame:
    """Return movies that have a common genre, labelled with the highest-priority one."""
    return movie_stats.select(
        "movie_id", primary_genre().alias("genre"), *STAT_COLUMNS
    ).filter("genre IS NOT NULL")


def movies_by_single_genre(movie_stats: DataFrame) -> DataFrame:
    """Return movies whose only genre is one of the common genres."""
    return movie_stats.select(
        "movie_id", single_genre().alias("genre"), *STAT_COLUMNS
    ).filter("genre IS NOT NULL")


def genre_combination_stats(movie_stats: DataFrame) -> DataFrame:
    """Aggregate ratings by the full ``genres`` string. Nulls and empty strings form separate groups."""
    return roll_up_stats(movie_stats, "genres").select("genres", *STAT_COLUMNS)


def rank_release_years(movie_stats: DataFrame) -> DataFrame:
    """Rank release years by mean rating. Four-digit years have low cardinality, so an unpartitioned window is safe."""
    rank_exprs = named_exprs(
        place="row_number() OVER (ORDER BY avg_rating DESC, release_year NULLS LAST)"
    )
    return roll_up_stats(movie_stats, "release_year").select(
        "release_year", *STAT_COLUMNS, *rank_exprs
    )


def stats_by_rating_year(ratings: DataFrame) -> DataFrame:
    return rating_stats(with_rating_year(ratings), "rating_year").select(
        "rating_year", *STAT_COLUMNS
    )


def most_rated_movies(
    movie_stats: DataFrame, movies: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` movies by rating count. The catalogue is filtered to those movies before joining titles."""
    top_movies = top_k(
        movie_stats.select("movie_id", *STAT_COLUMNS), [desc("n"), "movie_id"], k
    )
    titles = prefilter_by_keys(
        movies.select("movie_id", "title"), top_movies, "movie_id"
    )
    return top_movies.join(titles, "movie_id", "left").select(
        "place", "movie_id", "title", *STAT_COLUMNS
    )


def most_rated_genre_combinations(movie_stats: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = top_k(
        genre_combination_stats(movie_stats), [desc("n"), asc_nulls_last("genres")], k
    )
    return ranked.select("place", "genres", *STAT_COLUMNS)


def release_extremes(movie_stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` 'earliest' and 'latest' movies by release year and id, each group ranked in ascending order."""
    movies_with_year = movie_stats.select("movie_id", "release_year", "title").filter(
        "release_year IS NOT NULL"
    )
    extremes = [
        movies_with_year.orderBy("release_year", "movie_id", ascending=ascending)
        .limit(k)
        .withColumn("side", lit(side))
        for side, ascending in (("earliest", True), ("latest", False))
    ]
    rank_exprs = named_exprs(
        place="row_number() OVER (PARTITION BY side ORDER BY release_year, movie_id)"
    )
    return reduce(DataFrame.union, extremes).select(
        "side", *rank_exprs, *movies_with_year.columns
    )


def rating_box_by_release_year(movie_stats: DataFrame) -> BoxPlot:
    return BoxPlot(
        movie_stats.select("movie_id", "release_year", *STAT_COLUMNS),
        "release_year",
        "avg_rating",
    )


def rating_box_by_genre(movie_stats: DataFrame) -> BoxPlot:
    return BoxPlot(movies_by_primary_genre(movie_stats), "genre", "avg_rating")


def count_box_by_genre(movie_stats: DataFrame) -> BoxPlot:
    return BoxPlot(movies_by_primary_genre(movie_stats), "genre", "n")


def rating_box_by_single_genre(movie_stats: DataFrame) -> BoxPlot:
    return BoxPlot(movies_by_single_genre(movie_stats), "genre", "avg_rating")


BOX_PLOTS = {
    "box_rating_by_release_year": rating_box_by_release_year,
    "box_rating_by_genre": rating_box_by_genre,
    "box_count_by_genre": count_box_by_genre,
    "box_rating_by_single_genre": rating_box_by_single_genre,
}


def group_statistics(
    movie_stats: DataFrame, user_stats: DataFrame, year_stats: DataFrame
) -> DataFrame:
    """Return each group's count and mean in long format: ``section`` is the dimension and ``label`` its value."""
    sections = {
        "all": roll_up_stats(movie_stats, lit("all").alias("label")),
        "movie": movie_stats.withColumnRenamed("movie_id", "label"),
        "user": user_stats.withColumnRenamed("user_id", "label"),
        "genres": roll_up_stats(movie_stats, col("genres").alias("label")),
        "release_year": roll_up_stats(movie_stats, col("release_year").alias("label")),
        "rating_year": year_stats.withColumnRenamed("rating_year", "label"),
        "primary_genre": roll_up_stats(movie_stats, primary_genre().alias("label")),
    }
    tables = [
        stats.select(
            *named_exprs(section=f"'{section}'", label="string(label)"), *STAT_COLUMNS
        )
        for section, stats in sections.items()
    ]
    return reduce(DataFrame.union, tables)


def write_report(draft: SnapshotDraft, ratings: DataFrame, movies: DataFrame) -> None:
    """Write all exploration tables for valid ``ratings``. Movie and user aggregates are computed once and reused."""
    shared_aggregates = movie_rating_stats(ratings, movies), rating_stats(
        ratings, "user_id"
    )
    movie_stats, user_stats = run_concurrently(
        draft.spark, [partial(materialize, df) for df in shared_aggregates]
    )
    table_builders = {
        "column_summary": lambda: profile.summarize_ratings(ratings, movie_stats),
        "shape": lambda: profile.shape(movie_stats, user_stats),
        "ranges": lambda: profile.compute_value_ranges(ratings, movie_stats),
        "group_statistics": lambda: group_statistics(
            movie_stats, user_stats, stats_by_rating_year(ratings)
        ),
        "movies_by_primary_genre": lambda: movies_by_primary_genre(movie_stats),
        "hist_rating": lambda: histogram(ratings, "rating", RATING_BINS),
        "hist_movie_counts": lambda: histogram(movie_stats, "n", COUNT_BINS),
        "hist_user_counts": lambda: histogram(user_stats, "n", COUNT_BINS),
        "release_extremes": lambda: release_extremes(movie_stats),
        "most_rated_movies": lambda: most_rated_movies(movie_stats, movies),
        "most_rated_genre_combinations": lambda: most_rated_genre_combinations(
            movie_stats
        ),
    }

    def write_table(name: str, build: Callable[[], DataFrame]) -> None:
        draft.write(**{name: build()})

    def write_box_plot(name: str, build: Callable[[DataFrame], BoxPlot]) -> None:
        plot = build(movie_stats)
        draft.write(**{name: plot.statistics(), f"{name}_outliers": plot.outliers()})

    box_plot_writers = [partial(write_box_plot, *entry) for entry in BOX_PLOTS.items()]
    run_concurrently(
        draft.spark,
        box_plot_writers
        + [partial(write_table, *entry) for entry in table_builders.items()],
    )


def publish_exploration_report(
    ratings: DataFrame, movies: DataFrame, output: str
) -> Snapshot:
    """Publish the exploration report under ``output``, replacing any previous report."""
    with publishing(ratings.sparkSession, output) as draft:
        write_report(draft, ratings, movies)
    return draft
