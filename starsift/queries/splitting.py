"""Queries that sample and split ratings, and check held-out ratings for cold-start users and movies."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sampling, splits
from starsift.plans.holdout import prepare_holdout
from starsift.queries.loading import get_raw_file_dirs
from starsift.sources.outputs import new_output_path
from starsift.sources.tables import RATING_COLUMNS, read_valid_ratings


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating quantile strata (at most four) used for stratified splits."""
    return sampling.Strata(read_valid_ratings(spark, data_dir)).table()


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% sample, with an exact quota from each stratum."""
    return sampling.sample(
        read_valid_ratings(spark, data_dir), splits.HOLDOUT_SHARE, splits.HOLDOUT_SEED
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings 90/10 into dev and holdout. Holdout rows with an unseen user or movie are reassigned to dev."""
    return splits.split_holdout(read_valid_ratings(spark, data_dir))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings 80/20 into train and validation. Validation rows with an unseen user or movie are dropped."""
    return splits.split_validation(read_valid_ratings(spark, data_dir))


def latest_rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's latest rating to avoid leaking that user's future ratings into training."""
    return splits.split_leave_last_out(read_valid_ratings(spark, data_dir))


def prepare_dev_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dev and holdout tables from the raw files, and return their union."""
    split = prepare_holdout(
        spark, *get_raw_file_dirs(spark, data_dir), new_output_path(spark, "holdout")
    )
    ratings = split.table("dev").unionByName(split.table("holdout"))
    return ratings.select(
        *RATING_COLUMNS, "title", "genres", "stratum", "drawn", "part"
    )


def known_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warm-start validation ratings, whose user and movie both appear in the training set."""
    return splits.filter_warm_start_rows(
        read_valid_ratings(spark, data_dir, "probe_ratings"),
        read_valid_ratings(spark, data_dir),
    )


def cold_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start validation ratings, labeled by whether the user, movie or both are unseen in training."""
    return splits.filter_cold_start_rows(
        read_valid_ratings(spark, data_dir, "probe_ratings"),
        read_valid_ratings(spark, data_dir),
    )


def return_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cold-start validation ratings to the training set, since they can't be used for evaluation."""
    validation = read_valid_ratings(spark, data_dir, "probe_ratings")
    return splits.append_cold_start_rows(
        read_valid_ratings(spark, data_dir), validation
    )
