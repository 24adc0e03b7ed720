"""Parsers for headerless ``::``-delimited text files: ``user::movie::rating::ts`` and ``movie::title::genres``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, inline, size, struct

from starsift.functions.expressions import named_exprs
from starsift.functions.numbers import MAX_RATING, MIN_RATING
from starsift.functions.text import (
    null_if_empty,
    parse_decimal,
    parse_integer,
    split_fields,
)
from starsift.sources.tables import RATING_COLUMNS

DELIMITER = "::"
TEXT_SCHEMA = "line string"

# Nearly every rating line matches this pattern, and a match guarantees a status of 'ok'.
CANONICAL_RATING_LINE_PATTERN = (
    r"\A[0-9]{1,18}::[0-9]{1,18}::(?:0\.5|[1-4](?:\.[05])?|5(?:\.0)?)::1?[0-9]{1,9}\z"
)

RATING_STATUS_EXPR = f"""
    CASE WHEN n_fields != {len(RATING_COLUMNS)} THEN 'bad_shape'
         WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
         WHEN rating IS NULL OR rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING} THEN 'bad_rating'
         WHEN ts IS NULL THEN 'bad_time'
         ELSE 'ok' END"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file or directory, with a ``position`` that sorts by file name, then line order."""
    position_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row)"
    return (
        spark.read.schema(TEXT_SCHEMA)
        .text(path)
        .select("line", *named_exprs(position=position_expr))
    )


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into four typed fields and a ``status``: 'ok' or the first validation error.

    Unparseable fields are null; the remaining fields are returned regardless of status.
    """
    fields = col("fields")
    parsed = _append_parsed_columns(
        lines_df.select("line"),
        n_fields=size(fields),
        user_id=parse_integer(get(fields, 0)),
        movie_id=parse_integer(get(fields, 1)),
        rating=parse_decimal(get(fields, 2)),
        ts=parse_integer(get(fields, 3), "int").cast("bigint"),
    )
    return parsed.select(
        "line", *RATING_COLUMNS, *named_exprs(status=RATING_STATUS_EXPR)
    )


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line``, appending ``movie_id``, ``title``, ``genres`` and a ``status`` of 'ok' or 'bad_id'.

    Title and genres are preserved verbatim, or null if empty or missing. Extra fields are ignored.
    """
    fields = col("fields")
    parsed = _append_parsed_columns(
        lines_df,
        movie_id=parse_integer(get(fields, 0)),
        title=null_if_empty(get(fields, 1)),
        genres=null_if_empty(get(fields, 2)),
    )
    return parsed.select(
        "*", *named_exprs(status="IF(movie_id IS NULL, 'bad_id', 'ok')")
    )


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'ok'").select(*RATING_COLUMNS)


def get_latest_valid_movies(parsed: DataFrame) -> DataFrame:
    """Return each movie's last valid record, which fully replaces earlier ones. ``n_lines`` counts its valid lines."""
    agg_exprs = named_exprs(
        last="max_by(struct(title, genres), position)", n_lines="count(*)"
    )
    return (
        parsed.filter("status = 'ok'")
        .groupBy("movie_id")
        .agg(*agg_exprs)
        .select("movie_id", "last.*", "n_lines")
    )


def rejected_ratings(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their status and any parsed fields. Canonical lines skip parsing."""
    return parsed.filter(~col("line").rlike(CANONICAL_RATING_LINE_PATTERN)).filter(
        "status != 'ok'"
    )


def rejected_movies(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status != 'ok'").select("line", "status")


def _append_parsed_columns(lines_df: DataFrame, **columns: Column) -> DataFrame:
    """Append ``columns``, which are expressions over the line's ``fields``.

    A single-row generator blocks predicate pushdown. With a plain projection, a downstream filter would be pushed
    down and would repeat the split and regex match for every field reference.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return lines_df.withColumn("fields", split_fields("line", DELIMITER)).select(
        *lines_df.columns, inline(array(record))
    )
