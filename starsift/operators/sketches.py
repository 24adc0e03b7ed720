"""Approximate statistics from mergeable sketches. The input is scanned once, and only the sketches are shuffled.

Each scan task builds its own sketches. They are merged in a two-level aggregation, so no single task receives them all.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from starsift.functions.expressions import double_array_sql, named_exprs, quoted
from starsift.functions.numbers import finite
from starsift.operators.features import with_rating_year
from starsift.operators.quantiles import QUARTILES
from starsift.operators.ranking import TOP_K, top_k
from starsift.sources.scratch import materialize

# The relative rank error of an approximate quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
KLL_SIZE = 2 * QUANTILE_ACCURACY

# 2**15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_PRECISION = 15

# With this many counters, the error in an estimated frequency is at most 0.01% of the total row count.
TRACKED_ITEMS = 10_000

# Number of intermediate sketches in the first level of the merge.
MERGE_BUCKETS = 256


def approx_column_quartiles(df: DataFrame) -> DataFrame:
    """Return the finite value count ``n`` and approximate quartiles of each column. All columns must be numeric."""
    columns = list(map(quoted, df.columns))
    values = _with_merge_bucket(
        df.select([finite(quoted(name)).alias(name) for name in df.columns])
    )
    partial_agg_sql = (
        "struct(count({0}) AS n, kll_sketch_agg_double({0}, {1}) AS sketch) AS {0}"
    )
    final_agg_sql = "struct(coalesce(sum({0}.n), 0) AS n, kll_merge_agg_double({0}.sketch, {1}) AS sketch) AS {0}"
    partial_sketches = values.groupBy("_lane").agg(
        *(expr(partial_agg_sql.format(name, KLL_SIZE)) for name in columns)
    )
    merged = partial_sketches.selectExpr(
        *(final_agg_sql.format(name, KLL_SIZE) for name in columns)
    )
    unpivoted = merged.unpivot([], columns, "column_name", "summary").select(
        "column_name", "summary.*"
    )
    quartiles_sql = f"IF(n > 0, kll_sketch_get_quantile_double(sketch, {double_array_sql(QUARTILES.values())}), NULL)"
    return unpivoted.select("*", *named_exprs(quartiles=quartiles_sql)).select(
        "column_name", "n", *_unpack_quartiles()
    )


def approx_group_quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles of ``value`` for each group."""
    values = df.select(group, finite(value).alias("value"))
    agg_exprs = named_exprs(
        n="count(value)",
        min_value="min(value)",
        quartiles=_approx_quartiles_sql("value"),
        max_value="max(value)",
    )
    return (
        values.groupBy(group)
        .agg(*agg_exprs)
        .select(group, "n", "min_value", *_unpack_quartiles(), "max_value")
    )


def approx_distinct_counts_by_year(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per rating year, and cumulatively by merging the yearly sketches."""
    ratings_with_year = _with_merge_bucket(
        with_rating_year(ratings.filter("ts IS NOT NULL"))
    )
    partial_sketches = ratings_with_year.groupBy("rating_year", "_lane").agg(
        *named_exprs(
            n="count(*)",
            users=f"hll_sketch_agg(user_id, {DISTINCT_PRECISION})",
            movies=f"hll_sketch_agg(movie_id, {DISTINCT_PRECISION})",
        )
    )
    merge_exprs = named_exprs(
        n="sum(n)", users="hll_union_agg(users)", movies="hll_union_agg(movies)"
    )
    yearly_sketches = partial_sketches.groupBy("rating_year").agg(*merge_exprs)
    estimates = named_exprs(
        n_users="hll_sketch_estimate(users)",
        n_movies="hll_sketch_estimate(movies)",
        users_to_date="hll_sketch_estimate(hll_union_agg(users) OVER (ORDER BY rating_year))",
        movies_to_date="hll_sketch_estimate(hll_union_agg(movies) OVER (ORDER BY rating_year))",
    )
    return yearly_sketches.select("rating_year", "n", *estimates)


def approx_most_frequent(
    df: DataFrame, key: str, k: int = TOP_K, max_counters: int = TRACKED_ITEMS
) -> DataFrame:
    """Estimate the top ``k`` values of an integer ``key`` by frequency, with ``place``, ``n_estimate`` and exact ``n_total``.

    Each task keeps up to ``max_counters`` counters (Misra and Gries, 1982) and emits the number of occurrences of each
    value while it was tracked. These partial counts are summed by value. The result never overestimates, and
    underestimates by at most ``n_total / max_counters``. Nulls are ignored.
    """
    max_counters = max(max_counters, k)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items, counters, observed_counts, n_rows = (
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0),
            0,
        )
        for batch in batches:
            batch_items, batch_counts = np.unique(
                batch["item"].to_numpy(), return_counts=True
            )
            items, inverse_idx = np.unique(
                np.append(items, batch_items), return_inverse=True
            )
            counters, observed_counts = (
                np.bincount(inverse_idx, np.append(previous, batch_counts))
                for previous in (counters, observed_counts)
            )
            n_rows += batch.num_rows
            if len(items) > max_counters:
                order = np.argpartition(-counters, max_counters)
                top_idx = order[:max_counters]
                cutoff_idx = order[max_counters]
                items, counters, observed_counts = (
                    items[top_idx],
                    counters[top_idx] - counters[cutoff_idx],
                    observed_counts[top_idx],
                )
        yield pa.record_batch({"item": items, "n": observed_counts.astype(np.int64)})
        yield pa.record_batch({"item": pa.nulls(1, pa.int64()), "n": [n_rows]})

    items = df.select(col(key).cast("bigint").alias("item")).filter("item IS NOT NULL")
    partial_counts = materialize(
        items.mapInArrow(summarize_partition, "item bigint, n bigint")
    )
    n_total = partial_counts.filter("item IS NULL").agg(F.sum("n")).first()[0] or 0
    estimates = (
        partial_counts.filter("item IS NOT NULL")
        .groupBy(col("item").alias(key))
        .agg(*named_exprs(n_estimate="sum(n)"))
    )
    ranked = top_k(estimates, [desc("n_estimate"), key], k)
    return ranked.select(
        "place", key, "n_estimate", *named_exprs(n_total=f"{n_total}L")
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS)


def _approx_quartiles_sql(column: str) -> str:
    return f"percentile_approx({quoted(column)}, {double_array_sql(QUARTILES.values())}, {QUANTILE_ACCURACY})"


def _unpack_quartiles() -> list[Column]:
    return named_exprs(
        **{name: f"quartiles[{index}]" for index, name in enumerate(QUARTILES)}
    )
