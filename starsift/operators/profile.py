"""Data profiling for a ratings table: shape, column summaries, value ranges and data quality checks.

The profile describes the ratings joined to the movies table, but avoids the row-level join: movie columns are
profiled from ``movie_stats`` (see ``movie_rating_stats``), with each movie weighted by its rating count.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, struct

from starsift.functions.dates import rating_year
from starsift.functions.expressions import named_exprs, quoted
from starsift.functions.numbers import RATING_STEP, finite, on_scale
from starsift.operators.features import select_movie_features
from starsift.operators.quantiles import QUARTILES, count_values, exact_quantiles
from starsift.sources.tables import RATING_COLUMNS

TEXT_COLUMNS = ("title", "genres")

QUALITY_CHECKS = (
    "null_rating",
    "off_scale",
    "off_step",
    "null_ts",
    "unlisted_movie",
    "no_release_year",
    "before_release",
    "repeated_row",
    "repeated_pair",
)


def shape(movie_stats: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, columns, users, movies and genre combinations."""
    user_count = user_stats.agg(*named_exprs(n_users="count(*)"))
    genre_combos = movie_stats.groupBy("genres").agg(
        *named_exprs(n="sum(n)", n_movies="count(*)")
    )
    totals = genre_combos.agg(
        *named_exprs(
            n_rows="sum(n)", n_movies="sum(n_movies)", n_genre_combos="count(genres)"
        )
    )
    n_cols = lit(len(RATING_COLUMNS) + len(TEXT_COLUMNS)).alias("n_cols")
    return (
        _combine_summaries(user_count, totals)
        .fillna(0)
        .select("n_rows", n_cols, "n_users", "n_movies", "n_genre_combos")
    )


def summarize_ratings(ratings: DataFrame, movie_stats: DataFrame) -> DataFrame:
    """Run ``summarize_numeric_columns`` on the ratings, and append row and null counts for title and genres."""
    null_counts = named_exprs(
        **{name: f"sum(n) FILTER (WHERE {name} IS NULL)" for name in TEXT_COLUMNS}
    )
    text_summary = movie_stats.agg(
        *named_exprs(dtype="'string'", n="sum(n)"), *null_counts
    ).fillna(0)
    text_summary = text_summary.unpivot(
        ["dtype", "n"], list(TEXT_COLUMNS), "column_name", "n_null"
    )
    return summarize_numeric_columns(ratings).unionByName(
        text_summary, allowMissingColumns=True
    )


def summarize_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute each column's type, counts, min, max, mean and exact quartiles in a single scan.

    All columns must be numeric. NaN and infinite values are treated as null.
    """
    unpivoted = df.select(
        posexplode(array(*[col(quoted(name)).cast("double") for name in df.columns]))
    )
    counts = count_values(unpivoted, "col", ["pos"])
    column_stats = counts.groupBy("pos").agg(
        *named_exprs(
            n="sum(n)",
            n_null="sum(n) FILTER (WHERE value IS NULL)",
            min_value="min(value)",
            mean="sum(value * n) / sum(n) FILTER (WHERE value IS NOT NULL)",
            max_value="max(value)",
        )
    )
    metadata_structs = [
        struct(
            lit(position).alias("pos"),
            lit(name).alias("column_name"),
            lit(data_type).alias("dtype"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    column_metadata = df.sparkSession.tvf.inline(array(*metadata_structs))
    return (
        _combine_summaries(
            column_metadata,
            column_stats,
            exact_quantiles(counts, QUARTILES, ["pos"]),
            keys=["pos"],
        )
        .fillna(0, ["n", "n_null"])
        .select(
            "column_name",
            "dtype",
            "n",
            "n_null",
            "min_value",
            "q1",
            "median",
            "mean",
            "q3",
            "max_value",
        )
    )


def compute_value_ranges(ratings: DataFrame, movie_stats: DataFrame) -> DataFrame:
    """Return the min and max of the finite ratings, release years and rating years."""
    rating = finite("rating")
    rating_ranges = ratings.agg(
        array(F.min(rating), F.max(rating)).alias("rating"),
        array(rating_year(F.min("ts")), rating_year(F.max("ts"))).alias("rating_year"),
    )
    movie_ranges = movie_stats.agg(
        *named_exprs(release_year="array(min(release_year), max(release_year))")
    )
    unpivoted = [
        df.unpivot([], df.columns, "column_name", "ends")
        for df in (rating_ranges, movie_ranges)
    ]
    return reduce(DataFrame.union, unpivoted).select(
        "column_name", *named_exprs(min_value="ends[0]", max_value="ends[1]")
    )


def run_quality_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and fraction of rows that fail each of the ``QUALITY_CHECKS``. A row can fail several checks."""
    rating = col("rating")
    movie_year_counts = ratings.groupBy(
        "movie_id", rating_year().alias("rating_year")
    ).agg(
        *named_exprs(n="count(*)", null_rating="count_if(rating IS NULL)"),
        count_if(~on_scale(rating)).alias("off_scale"),
        count_if(on_scale(rating) & (rating % RATING_STEP != 0)).alias("off_step"),
    )
    movie_features = select_movie_features(movies).withColumn("listed", lit(True))
    value_checks = movie_year_counts.join(movie_features, "movie_id", "left").agg(
        *named_exprs(
            n_rows="sum(n)",
            null_rating="sum(null_rating)",
            off_scale="sum(off_scale)",
            off_step="sum(off_step)",
            null_ts="sum(n) FILTER (WHERE rating_year IS NULL)",
            unlisted_movie="sum(n) FILTER (WHERE listed IS NULL)",
            no_release_year="sum(n) FILTER (WHERE listed AND release_year IS NULL)",
            before_release="sum(n) FILTER (WHERE rating_year < release_year)",
        )
    )
    distinct_rows = (
        ratings.select(*RATING_COLUMNS)
        .distinct()
        .agg(*named_exprs(n_distinct="count(*)"))
    )
    distinct_pairs = ratings.agg(
        *named_exprs(n_pairs="count(DISTINCT user_id, movie_id)")
    )
    return (
        _combine_summaries(value_checks, distinct_rows, distinct_pairs)
        .fillna(0)
        .select(
            "*",
            *named_exprs(
                repeated_row="n_rows - n_distinct", repeated_pair="n_rows - n_pairs"
            ),
        )
        .unpivot("n_rows", list(QUALITY_CHECKS), "check_name", "n_failed")
        .select(
            "check_name", "n_failed", *named_exprs(share="try_divide(n_failed, n_rows)")
        )
    )


def _combine_summaries(*summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries with disjoint non-key columns. Each must have one row per key, or a single row if no keys."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.groupBy(*keys).agg(
        *named_exprs(
            **{name: f"max({name})" for name in unioned.columns if name not in keys}
        )
    )
