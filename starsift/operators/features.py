"""Enrich ratings with movie attributes and calendar years."""

from pyspark.sql import DataFrame

from starsift.functions.dates import rating_year
from starsift.functions.expressions import named_exprs
from starsift.functions.movies import primary_genre, release_year
from starsift.operators.joins import lookup_join


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``release_year`` to the movies table, so it is computed once per movie instead of once per rating."""
    return movies.select(
        "movie_id", "title", "genres", release_year().alias("release_year")
    )


def select_movie_features(movies: DataFrame) -> DataFrame:
    """Select the movie columns used by models. Titles can be long, so they are dropped to keep joins small."""
    return with_release_year(movies).drop("title")


def with_rating_year(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("rating_year", rating_year())


def enrich_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``, ``genres``, ``release_year`` and ``rating_year``. Movie columns are null for unmatched ratings."""
    joined = lookup_join(ratings, with_release_year(movies), "movie_id")
    return with_rating_year(
        joined.select(*ratings.columns, "title", "genres", "release_year")
    )


def label_primary_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ratings of movies in a common genre, with that ``genre`` and an ``is_single`` flag if it is the only one."""
    movie_genres = movies.select(
        "movie_id", "genres", primary_genre().alias("genre")
    ).filter("genre IS NOT NULL")
    joined = lookup_join(ratings, movie_genres, "movie_id", "inner")
    return joined.select(
        *ratings.columns, "genres", "genre", *named_exprs(is_single="genres = genre")
    )
