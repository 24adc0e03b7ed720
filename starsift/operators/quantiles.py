"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead counts the values,
sorts them into ranges across the cluster, and processes only the few ranges that contain a target position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions.expressions import ColumnOrName, double, named_exprs
from starsift.functions.numbers import finite
from starsift.operators.joins import lookup_join
from starsift.sources.scratch import materialize
from starsift.sources.sizes import materialize_for_size_check

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

VALUES_PER_RANGE = 32_768


def count_values(
    rows: DataFrame, value: ColumnOrName, groups: Sequence[str] = ()
) -> DataFrame:
    """Materialize the count ``n`` of each ``value`` per group, sorted ascending and split into numbered ranges.

    Null, NaN and infinite values are all counted as null. Materialize floating-point sums before passing them in: a
    retried task could sum in a different order and shuffle the result to a different partition.
    """
    counts = rows.groupBy(*groups, finite(value).alias("value")).agg(
        *named_exprs(n="count(*)")
    )
    range_id = named_exprs(
        range=f"monotonically_increasing_id() DIV {VALUES_PER_RANGE}"
    )
    return materialize(counts.orderBy(*groups, "value").select("*", *range_id))


def exact_quantiles(
    counts: DataFrame, probabilities: Mapping[str, float], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute quantiles from the output of ``count_values``, with one column per named probability.

    Groups with no non-null values are omitted. The p quantile of m values is linearly interpolated at the zero-based
    position ``(m - 1) * p``.
    """
    counts = counts.filter("value IS NOT NULL")
    positions = {name: f"((m - 1) * {double(p)})" for name, p in probabilities.items()}

    group_window = Window.partitionBy(*groups)
    target_ranges = (
        counts.groupBy(*groups, "range")
        .agg(*named_exprs(size="sum(n)"))
        .withColumns(
            {
                "m": F.sum("size").over(group_window),
                "stop": F.sum("size").over(group_window.orderBy("range")),
            }
        )
        .filter(
            " OR ".join(
                f"(stop - size <= ceil({pos}) AND floor({pos}) < stop)"
                for pos in positions.values()
            )
        )
        .select(*groups, "range", "m", *named_exprs(start="stop - size"))
    )
    range_window = Window.partitionBy(*groups, "range").orderBy("value")
    candidates = lookup_join(
        counts,
        materialize_for_size_check(target_ranges),
        [*groups, "range"],
        "inner",
        null_safe=True,
    )
    candidates = candidates.withColumn(
        "stop", col("start") + F.sum("n").over(range_window)
    )
    return candidates.groupBy(*groups).agg(
        *named_exprs(
            **{name: _interpolation_sql(pos) for name, pos in positions.items()}
        )
    )


def _interpolation_sql(position: str) -> str:
    lower = f"min(value) FILTER (WHERE stop > floor({position}))"
    upper = f"min(value) FILTER (WHERE stop > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
