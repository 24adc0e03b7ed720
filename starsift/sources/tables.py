"""Schemas and readers for the rating service's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.numbers import on_scale

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
FEED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, received_at timestamp"
LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "probe_ratings": RATINGS_SCHEMA,
    "exam_ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_valid_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read a ratings table, keeping only ratings in the valid range. Rows are not deduplicated."""
    return read_table(spark, data_dir, name).filter(on_scale())


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
