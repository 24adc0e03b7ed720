"""Queries that backfill the streaming jobs from the archived feed and return each job's output table.

The archive is replayed in multiple batches, and the job is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.queries.modeling import fit_and_save_model
from starsift.sources.outputs import new_output_path
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_table
from starsift.streaming.feed import FeedJob
from starsift.streaming.ingest import RatingFileIngest
from starsift.streaming.reconcile import ReconciledFeed
from starsift.streaming.scoring import ErrorMonitor, ScoredEvents, UserEffects
from starsift.streaming.statistics import (
    DailyRatings,
    LatestRatings,
    MovieStats,
    WeeklyTopMovies,
)

N_BACKFILL_BATCHES = 2


def stream_ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files as they arrive in the landing directory, processing each line exactly once."""
    job = RatingFileIngest(spark, new_output_path(spark, RatingFileIngest.__name__))
    return job.backfill(
        read_table(spark, data_dir, "rating_lines"),
        scratch_path(spark, "landing"),
        N_BACKFILL_BATCHES,
    )


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's rating count and mean, initialized from the historical ratings."""
    return _backfill(
        spark, data_dir, MovieStats, history=read_table(spark, data_dir, "ratings")
    )


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating count, distinct users and mean rating by event date, accepting events up to seven days late."""
    return _backfill(spark, data_dir, DailyRatings)


def stream_weekly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranking of each week's ten most-rated movies, updating it when late ratings arrive."""
    return _backfill(
        spark, data_dir, WeeklyTopMovies, movies=read_table(spark, data_dir, "movies")
    )


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late events and rating updates."""
    return _backfill(spark, data_dir, LatestRatings)


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update user effects as ratings arrive, so that new users get personalized predictions before the next fit."""
    return _backfill(
        spark, data_dir, UserEffects, history=read_table(spark, data_dir, "ratings")
    )


def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming event with the saved model."""
    movies = read_table(spark, data_dir, "movies")
    return _backfill(
        spark,
        data_dir,
        ScoredEvents,
        model_path=fit_and_save_model(spark, data_dir),
        movies=movies,
    )


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the saved model's daily RMSE on incoming ratings, and flag the days that miss the target."""
    movies = read_table(spark, data_dir, "movies")
    return _backfill(
        spark,
        data_dir,
        ErrorMonitor,
        model_path=fit_and_save_model(spark, data_dir),
        movies=movies,
    )


def stream_reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store or quarantine each event exactly once, even if late or duplicated, and reconcile the input row counts."""
    return _backfill(spark, data_dir, ReconciledFeed)


def _backfill(
    spark: SparkSession, data_dir: str, job_cls: type[FeedJob], **job_kwargs: object
) -> DataFrame:
    job = job_cls(spark, new_output_path(spark, job_cls.__name__), **job_kwargs)
    return job.backfill(
        read_table(spark, data_dir, "rating_feed"),
        scratch_path(spark, "landing"),
        N_BACKFILL_BATCHES,
    )
