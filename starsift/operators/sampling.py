"""Seeded stratified sampling with an exact sample size per stratum.

Each row is hashed to a pseudo-random sort key (``_ticket``), and the rows with the lowest keys in each stratum are
selected. The sample is therefore deterministic regardless of row order, partitioning or task retries.

No stratum is fully sorted. The keys are uniform, so the selection threshold lies in a narrow band around the sampling
fraction of the key range (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013). Only that band is
ranked.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starsift.functions.expressions import (
    bigint_array_sql,
    double,
    double_array_sql,
    named_exprs,
    quoted,
)
from starsift.operators.joins import repartition_by_key
from starsift.operators.quantiles import count_values, exact_quantiles
from starsift.session import get_task_count
from starsift.sources.scratch import materialize

# Quantiles of the outcome column used as stratum boundaries.
CUT_PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)

# The band's half-width is SEARCH_BAND_STDDEVS / sqrt(n) of the key range, so it holds about 10 * sqrt(n) of n rows.
# By Hoeffding's inequality, it misses the selection threshold with a probability of about exp(-50).
SEARCH_BAND_STDDEVS = 5.0

# Duplicate rows are numbered in chunks of this size, so any number of duplicates can be spread across the cluster.
COPIES_PER_CHUNK = 10_000
COPIES_PER_TASK = 1_000_000

MAX_ATTEMPTS = 3
MIN_TICKET, MAX_TICKET = -(2**63), 2**63 - 1


class Strata:
    """Up to four intervals of a numeric outcome, bounded by the distinct values among its min, quartiles and max.

    Strata are numbered from 1 and right-closed; the first includes the minimum. A constant column has one stratum.
    """

    def __init__(self, rows: DataFrame, outcome: str = "rating"):
        self._counts = count_values(rows, outcome)
        quantiles = exact_quantiles(
            self._counts, {f"cut_{i}": p for i, p in enumerate(CUT_PROBABILITIES)}
        ).first()
        cuts = sorted(set(quantiles) - {None})
        self.cuts = cuts * 2 if len(cuts) == 1 else cuts

    def number_of(self, column: str) -> Column:
        """Return the stratum number of each value in ``column``."""
        return expr(
            " + ".join(
                [
                    "1",
                    *[
                        f"IF({quoted(column)} > {double(cut)}, 1, 0)"
                        for cut in self.cuts[1:-1]
                    ],
                ]
            )
        )

    def table(self) -> DataFrame:
        """Return ``stratum``, ``lo``, ``hi`` and the row count ``n`` for each stratum, including empty strata.

        A null, NaN or infinite outcome belongs to no stratum and raises an error.
        """
        stratum_ids = self._counts.sparkSession.range(
            1, max(len(self.cuts), 1), numPartitions=1
        )
        validated_count = named_exprs(
            n="IF(value IS NULL, raise_error('the outcome must be a finite number'), n)"
        )
        stratum_counts = self._counts.select(
            self.number_of("value").alias("stratum"), *validated_count
        )
        all_strata = stratum_counts.unionByName(
            stratum_ids.select(*named_exprs(stratum="int(id)", n="0L"))
        )
        cuts_sql = double_array_sql(self.cuts)
        return all_strata.groupBy("stratum").agg(
            *named_exprs(
                lo=f"{cuts_sql}[stratum - 1]", hi=f"{cuts_sql}[stratum]", n="sum(n)"
            )
        )


def mark_stratified_sample(
    rows: DataFrame, fraction: float, seed: int, outcome: str = "rating"
) -> DataFrame:
    """Add ``stratum`` and a ``drawn`` flag that is true for exactly ``ceil(fraction * n)`` of each stratum's n rows.

    Duplicate rows are sampled individually. Sample sizes use exact rational arithmetic, so 7% of 100 rows is 7.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {fraction}")
    columns = list(map(quoted, rows.columns))
    # Spark's hash skips nulls, so hash a null indicator for each column as well.
    row_hash = (
        f"xxhash64({seed}L, {', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )
    count_exprs = named_exprs(_copies="count(*)", _repeated="int(count(*) > 1)")
    strata, stratum_sizes = _compute_strata(rows, outcome)
    # Cluster rows by their first column to reduce the size of downstream files and shuffles.
    deduplicated = repartition_by_key(
        rows.withColumn("_lead", F.hash(columns[0])), "_lead", sum(stratum_sizes)
    )
    deduplicated = (
        deduplicated.groupBy("_lead", *columns)
        .agg(*count_exprs)
        .sortWithinPartitions("_repeated", "_lead")
        .drop("_lead")
    )
    # Write the few duplicated rows to their own partition, so numbering their copies does not rescan the rest.
    hashed = materialize(deduplicated, partition_by="_repeated").select(
        "*", *named_exprs(_hash=row_hash)
    )
    sample_sizes = [math.ceil(Fraction(str(fraction)) * n) for n in stratum_sizes]
    candidates = _explode_duplicates(hashed, sum(stratum_sizes)).withColumn(
        "stratum", strata.number_of(outcome)
    )

    # Retry with new sort keys in the unlikely case that a band misses the threshold or two keys tie at it. The hash
    # includes the row count so that keys stay uniform even on rows left over from an earlier sample with the same seed.
    for attempt in range(MAX_ATTEMPTS):
        keyed = candidates.select(
            "*",
            *named_exprs(
                _ticket=f"xxhash64(_hash, _copy, {sum(stratum_sizes) + attempt}L)"
            ),
        )
        thresholds = _find_sample_thresholds(keyed, stratum_sizes, sample_sizes)
        if thresholds is not None:
            sample_flag = named_exprs(
                drawn=f"_ticket <= {bigint_array_sql(thresholds)}[stratum - 1]"
            )
            return keyed.select(*columns, "stratum", *sample_flag)
    raise RuntimeError(
        "the quotas could not be met; did the input change during the draw?"
    )


def sample(
    rows: DataFrame, fraction: float, seed: int, outcome: str = "rating"
) -> DataFrame:
    """Return only the rows selected by ``mark_stratified_sample``, with their stratum."""
    return (
        mark_stratified_sample(rows, fraction, seed, outcome)
        .filter("drawn")
        .drop("drawn")
    )


def _compute_strata(rows: DataFrame, outcome: str) -> tuple[Strata, list[int]]:
    strata = Strata(rows, outcome)
    return strata, [stratum.n for stratum in sorted(strata.table().collect())] or [0]


def _explode_duplicates(deduplicated: DataFrame, n_rows: int) -> DataFrame:
    """Repeat each distinct row ``_copies`` times, with a ``_copy`` index that distinguishes the duplicates."""
    first_copies = deduplicated.select("*", *named_exprs(_copy="1L"))
    chunk_starts = named_exprs(
        _first=f"explode(sequence(2L, _copies, {COPIES_PER_CHUNK}L))"
    )
    chunks = deduplicated.filter("_repeated = 1").select("*", *chunk_starts)
    repartitioned = chunks.repartition(
        get_task_count(deduplicated.sparkSession, n_rows, COPIES_PER_TASK),
        "_hash",
        "_first",
    )
    copy_index = named_exprs(
        _copy=f"explode(sequence(_first, least(_copies, _first + {COPIES_PER_CHUNK - 1})))"
    )
    return first_copies.union(
        repartitioned.select(*map(quoted, deduplicated.columns), *copy_index)
    )


def _find_sample_thresholds(
    candidates: DataFrame, stratum_sizes: Sequence[int], sample_sizes: Sequence[int]
) -> list[int] | None:
    """Return the sort key threshold that gives each stratum its exact sample size, or None if any is not found."""
    bands = [
        _threshold_search_band(n, sample_size)
        for n, sample_size in zip(stratum_sizes, sample_sizes)
    ]
    band_start = f"{bigint_array_sql(start for start, _ in bands)}[stratum - 1]"
    band_end = f"{bigint_array_sql(end for _, end in bands)}[stratum - 1]"
    thresholds = dict(
        candidates.filter(f"_ticket <= {band_end}")
        .groupBy(
            "stratum",
            *named_exprs(ticket=f"IF(_ticket >= {band_start}, _ticket, NULL)"),
        )
        .agg(*named_exprs(n="count(*)"))
        .select(
            "*",
            *named_exprs(
                reached="sum(n) OVER (PARTITION BY stratum ORDER BY ticket NULLS FIRST)"
            ),
        )
        .filter(
            f"ticket IS NOT NULL AND reached = {bigint_array_sql(sample_sizes)}[stratum - 1]"
        )
        .select("stratum", "ticket")
        .collect()
    )
    if len(thresholds) != sum(n > 0 for n in stratum_sizes):
        return None
    return [
        thresholds.get(stratum, MIN_TICKET)
        for stratum in range(1, len(stratum_sizes) + 1)
    ]


def _threshold_search_band(n: int, sample_size: int) -> tuple[int, int]:
    if n == 0:
        return MIN_TICKET, MAX_TICKET
    centre = MIN_TICKET + 2**64 * sample_size // n
    half_width = int(2**64 * SEARCH_BAND_STDDEVS / math.sqrt(n))
    return max(centre - half_width, MIN_TICKET), min(centre + half_width, MAX_TICKET)
