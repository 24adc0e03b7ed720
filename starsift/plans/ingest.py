"""Ingest raw text files into typed tables. Invalid lines are quarantined instead of failing the job."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.aggregates import rating_stats
from starsift.operators.features import enrich_with_movies
from starsift.sources import delimited
from starsift.sources.snapshots import Snapshot, publish, publishing

logger = logging.getLogger(__name__)


def load_rating_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Parse the text files at ``path`` into ``ratings`` and ``rejected_ratings``."""
    parsed = delimited.parse_rating_lines(delimited.read_lines(spark, path))
    return {
        "ratings": delimited.accepted_ratings(parsed),
        "rejected_ratings": delimited.rejected_ratings(parsed),
    }


def load_movie_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Parse the text files at ``path`` into ``movies`` and ``rejected_movies``."""
    parsed = delimited.parse_movie_lines(delimited.read_lines(spark, path))
    return {
        "movies": delimited.get_latest_valid_movies(parsed),
        "rejected_movies": delimited.rejected_movies(parsed),
    }


def ingest_ratings(spark: SparkSession, ratings_path: str, output: str) -> Snapshot:
    """Publish the tables from ``load_rating_tables``. Reruns overwrite them, so the job is idempotent."""
    return publish(spark, output, **load_rating_tables(spark, ratings_path))


def ingest_movies(spark: SparkSession, movies_path: str, output: str) -> Snapshot:
    """Publish the tables from ``load_movie_tables``. Reruns overwrite them, so the job is idempotent."""
    return publish(spark, output, **load_movie_tables(spark, movies_path))


def build_facts(
    spark: SparkSession, ratings_path: str, movies_path: str, output: str
) -> Snapshot:
    """Publish the enriched valid ratings as ``facts``, along with the catalogue and both quarantine tables.

    The number of ratings with no matching movie in the catalogue is logged and stored as ``n_unlisted_ratings``.
    """
    with publishing(spark, output) as draft:
        tables = load_rating_tables(spark, ratings_path)
        ratings = tables.pop("ratings")
        draft.write(**tables, **load_movie_tables(spark, movies_path))
        movies = draft.table("movies")
        draft.write(facts=enrich_with_movies(ratings, movies))

        unmatched_stats = rating_stats(draft.table("facts"), "movie_id").join(
            movies, "movie_id", "left_anti"
        )
        draft.info["n_unlisted_ratings"] = unmatched_stats.selectExpr(
            "coalesce(sum(n), 0)"
        ).first()[0]
    logger.info(
        "%d ratings are of movies that the catalogue lacks",
        draft.info["n_unlisted_ratings"],
    )
    return draft
