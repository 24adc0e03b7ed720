"""Histogram and box plot statistics. Null, NaN and infinite values are ignored."""

from pyspark.sql import DataFrame

from starsift.functions.expressions import double, named_exprs, quoted
from starsift.functions.numbers import SCORE_TOLERANCE, finite
from starsift.operators.joins import lookup_join
from starsift.operators.quantiles import QUARTILES, count_values, exact_quantiles
from starsift.sources.scratch import materialize
from starsift.sources.sizes import materialize_for_size_check

# Keeps a value on the upper edge of a bin in that bin despite floating-point error.
EDGE_TOLERANCE = 1e-8

# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5


def histogram(rows: DataFrame, value: str, bins: int) -> DataFrame:
    """Return ``bin``, ``lo``, ``hi`` and ``n`` for equal-width bins, including empty bins.

    The first bin is centred on the minimum and the last on the maximum. Bins are right-closed. The result has a
    single bin if all values are equal, and is empty if there are no values.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    values = rows.select(finite(value).alias("value")).filter("value IS NOT NULL")
    counts = materialize(values.groupBy("value").agg(*named_exprs(n="count(*)")))
    min_value, max_value, n_distinct = counts.selectExpr(
        "min(value)", "max(value)", "count(*)"
    ).first()

    if n_distinct > 1:
        width = (max_value - min_value) / (bins - 1)
        bin_index_sql = f"ceil((value - {double(min_value)}) / {double(width)} - 0.5D - {double(EDGE_TOLERANCE)})"
    else:
        bins, width, bin_index_sql = n_distinct, 0.0, "0"
    empty_bins = rows.sparkSession.range(0, bins, numPartitions=1).select(
        *named_exprs(bin="int(id)", n="0L")
    )
    bin_counts = counts.select(
        *named_exprs(bin=f"int({bin_index_sql})"), "n"
    ).unionByName(empty_bins)
    return bin_counts.groupBy("bin").agg(
        *named_exprs(
            lo=f"{double(min_value)} + (bin - 0.5D) * {double(width)}",
            hi=f"{double(min_value)} + (bin + 0.5D) * {double(width)}",
            n="sum(n)",
        )
    )


class BoxPlot:
    """Box plot statistics of ``value`` per ``group``, using exact quartiles. Null keys form their own group."""

    def __init__(self, rows: DataFrame, group: str, value: str):
        self._rows = rows.filter(finite(value).isNotNull())
        self._group = group
        self._value = value
        self._counts = count_values(self._rows, value, [group])
        fence_offset = f"({double(WHISKER_IQR_MULTIPLIER)} * (q3 - q1) + {double(SCORE_TOLERANCE)})"
        fences = named_exprs(
            fence_lo=f"q1 - {fence_offset}", fence_hi=f"q3 + {fence_offset}"
        )
        self._boxes = materialize_for_size_check(
            exact_quantiles(self._counts, QUARTILES, [group]).select("*", *fences)
        )

    def statistics(self) -> DataFrame:
        """Return each group's row count, quartiles, whiskers (min and max excluding outliers) and outlier count."""
        within_fences = "value BETWEEN fence_lo AND fence_hi"
        agg_exprs = named_exprs(
            n="sum(n)",
            whisker_lo=f"min(value) FILTER (WHERE {within_fences})",
            q1="max(q1)",
            median="max(median)",
            q3="max(q3)",
            whisker_hi=f"max(value) FILTER (WHERE {within_fences})",
            n_outliers=f"sum(IF({within_fences}, 0, n))",
        )
        return (
            lookup_join(self._counts, self._boxes, self._group, null_safe=True)
            .groupBy(self._group)
            .agg(*agg_exprs)
        )

    def outliers(self) -> DataFrame:
        """Return the rows outside the whiskers, with ``side`` set to 'low' or 'high'."""
        value_col = quoted(self._value)
        return (
            lookup_join(self._rows, self._boxes, self._group, null_safe=True)
            .filter(f"{value_col} NOT BETWEEN fence_lo AND fence_hi")
            .select(
                *self._rows.columns,
                *named_exprs(side=f"IF({value_col} < fence_lo, 'low', 'high')"),
            )
        )
