"""Queries that ingest raw text files and merge new data into stored tables.

The raw input is archived in the ``rating_lines`` and ``movie_lines`` tables and replayed as text files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.plans import ingest, maintenance
from starsift.session import run_concurrently
from starsift.sources.outputs import new_output_path
from starsift.sources.replay import export_lines
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_table


def rating_files(spark: SparkSession, data_dir: str) -> str:
    """Export the archived rating lines as text files and return the new directory."""
    return export_lines(
        read_table(spark, data_dir, "rating_lines"), scratch_path(spark, "rating-files")
    )


def movie_files(spark: SparkSession, data_dir: str) -> str:
    """Export the archived catalogue lines as text files, preserving line order, and return the new directory."""
    return export_lines(
        read_table(spark, data_dir, "movie_lines"),
        scratch_path(spark, "movie-files"),
        ordered=True,
    )


def get_raw_file_dirs(spark: SparkSession, data_dir: str) -> list[str]:
    """Run ``rating_files`` and ``movie_files`` concurrently and return their output directories."""
    return run_concurrently(
        spark,
        [partial(export, spark, data_dir) for export in (rating_files, movie_files)],
    )


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating files and return each line's typed fields and status ('ok' or the rejection reason)."""
    snapshot = ingest.ingest_ratings(
        spark, rating_files(spark, data_dir), new_output_path(spark, "ratings")
    )
    accepted = snapshot.table("ratings").withColumn("status", lit("ok"))
    return accepted.unionByName(snapshot.table("rejected_ratings").drop("line"))


def ingest_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalogue files and deduplicate by movie, keeping the last valid line."""
    return ingest.ingest_movies(
        spark, movie_files(spark, data_dir), new_output_path(spark, "movies")
    ).table("movies")


def build_rating_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the raw files: valid ratings with title, genres, release year and rating year."""
    return ingest.build_facts(
        spark, *get_raw_file_dirs(spark, data_dir), new_output_path(spark, "facts")
    ).table("facts")


def merge_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming catalogue into a stored copy of ``movies`` and return each movie with its merge action."""
    movies = read_table(spark, data_dir, "movies")
    return maintenance.merge_catalog(
        spark, movie_files(spark, data_dir), new_output_path(spark, "catalog"), movies
    )


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the rating history, keeping the current rating for each (user, movie) pair."""
    current_ratings = maintenance.CurrentRatings(
        spark, new_output_path(spark, "current-ratings")
    )
    current_ratings.seed(read_table(spark, data_dir, "ratings"))
    return current_ratings.merge(read_table(spark, data_dir, "rating_feed"))
