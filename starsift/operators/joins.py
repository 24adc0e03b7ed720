"""Skew-aware many-to-one joins: broadcast when the lookup table is small enough, otherwise shuffle and salt hot keys."""

from collections.abc import Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from starsift.functions.expressions import double, named_exprs, quoted
from starsift.session import (
    ROWS_PER_TASK,
    get_uncapped_task_count,
    get_shuffle_parallelism,
)
from starsift.sources.scratch import materialize, materialize_bucketed, release
from starsift.sources.sizes import (
    fits_broadcast,
    fits_decoded,
    find_min_broadcastable_rank,
)

# Hot keys are detected by sampling. The sample only affects partitioning, never which rows are returned.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20

SALT_COLUMN = "_salt"
RARE_KEY_COLUMN = "_rare"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    If the lookup table is under the session's broadcast threshold and its strings and arrays are also small once
    decoded, it is broadcast and ``rows`` is not shuffled. Otherwise both sides are shuffled: each hot key is salted
    across several tasks, and its lookup row is replicated for each salt.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        null_safe: whether null join keys match each other.
        keys_from: a cheaper DataFrame with the same keys as ``rows``, sampled to detect hot keys.
        key_counts: a materialized table with the row count ``n`` per key, used instead of sampling.
    """
    keys = _as_list(on)
    if fits_broadcast(lookup_df):
        if fits_decoded(lookup_df):
            return equi_join(rows, broadcast(lookup_df), keys, how, null_safe=null_safe)
        lookup_df = lookup_df.hint("merge")
    n_salts = _salt_count_expr(
        rows if keys_from is None else keys_from, keys, key_counts
    )
    if n_salts is None:
        return equi_join(rows, lookup_df, keys, how, null_safe=null_safe)
    replicated = _replicate_per_salt(lookup_df, rows, keys, n_salts)
    return equi_join(
        _with_salt(rows, n_salts),
        replicated,
        [*keys, SALT_COLUMN],
        how,
        null_safe=null_safe,
    ).drop(SALT_COLUMN)


class IterativeLookupJoin:
    """A ``lookup_join`` for iterative jobs that join the same ``rows`` to successive lookup tables on the same keys.

    Small lookup tables are broadcast, and nothing is materialized. On the first large one, the rows are salted,
    shuffled and bucketed. Later joins shuffle only the lookup table, and each hot key spans several buckets.

    Use as a context manager and materialize join results inside the block: the bucketed data is released on exit.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str]):
        self._rows, self._keys = rows, _as_list(on)
        self._buckets: DataFrame | None = None
        self._n_salts = lit(1)

    def join(
        self,
        lookup_df: DataFrame,
        how: str = "left",
        *,
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the rows to ``lookup_df``, with the same result as ``lookup_join``. Null keys never match."""
        if fits_broadcast(lookup_df) and fits_decoded(lookup_df):
            return self._rows.join(broadcast(lookup_df), self._keys, how)
        if self._buckets is None:
            if (
                n_salts := _salt_count_expr(self._rows, self._keys, key_counts)
            ) is not None:
                self._n_salts = n_salts
            salted = _with_salt(self._rows, self._n_salts)
            self._buckets = materialize_bucketed(
                salted,
                [*self._keys, SALT_COLUMN],
                get_shuffle_parallelism(lookup_df.sparkSession),
            )
        replicated = _replicate_per_salt(
            lookup_df, self._rows, self._keys, self._n_salts
        )
        return self._buckets.join(
            replicated.hint("merge"), [*self._keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        if self._buckets is not None:
            release(self._buckets)
            self._buckets = None


class TieredLookupJoin:
    """A left ``lookup_join`` split into two steps, before and after a shuffle that the caller already needs.

    The most frequent keys, as many as fit in a broadcast, are joined after that shuffle, so their rows are shuffled
    only once and without the lookup columns. Only rows with the remaining, rare keys need a shuffle join beforehand.

    Args:
        lookup_df: a materialized lookup table, on which the column or SQL expression ``count`` gives rows per key.
    """

    def __init__(self, lookup_df: DataFrame, key: str, count: str = "n"):
        self._key, self._count = key, count
        self._values = [name for name in lookup_df.columns if name != key]
        frequency_rank = expr(f"int(4 * log2({count} + 1))")
        if fits_broadcast(lookup_df) and fits_decoded(lookup_df):
            self._common, self._rare = lookup_df, None
        elif (
            min_rank := find_min_broadcastable_rank(lookup_df, frequency_rank)
        ) is None:
            self._common, self._rare = None, lookup_df
        else:
            self._common = lookup_df.filter(frequency_rank >= min_rank)
            self._rare = lookup_df.filter(frequency_rank < min_rank)

    def attach_rare(
        self, rows: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Join the rare keys before the shuffle. May scan ``rows`` twice and add a column for ``attach_common``.

        If the lookup table's counts were not computed from ``rows``, pass ``keys_from`` as in ``lookup_join``.
        """
        if self._rare is None:
            return rows
        rare_lookup = self._rare.select(
            self._key, struct(*self._values).alias(RARE_KEY_COLUMN)
        )
        key_counts = (
            self._rare.select(self._key, *named_exprs(n=self._count))
            if keys_from is None
            else None
        )
        if self._common is None:
            return lookup_join(
                rows, rare_lookup, self._key, keys_from=keys_from, key_counts=key_counts
            )
        common_keys = broadcast(self._common.select(self._key))
        rare_rows = rows.join(common_keys, self._key, "left_anti")
        rare_keys = (
            None
            if keys_from is None
            else keys_from.join(common_keys, self._key, "left_anti")
        )
        joined = lookup_join(
            rare_rows,
            rare_lookup,
            self._key,
            keys_from=rare_keys,
            key_counts=key_counts,
        )
        return joined.unionByName(
            rows.join(common_keys, self._key, "left_semi"), allowMissingColumns=True
        )

    def attach_common(self, rows: DataFrame) -> DataFrame:
        """Broadcast-join the common keys after the shuffle. Preserves partitioning and adds the lookup columns."""
        if self._common is None:
            return rows.select("*", f"{RARE_KEY_COLUMN}.*").drop(RARE_KEY_COLUMN)
        joined = rows.join(broadcast(self._common), self._key, "left")
        if self._rare is None:
            return joined
        return joined.withColumns(
            {name: coalesce(name, f"{RARE_KEY_COLUMN}.{name}") for name in self._values}
        ).drop(RARE_KEY_COLUMN)


def materialize_for_cogroup(
    rows: DataFrame, key: str, n_tasks: int, *, dealt: bool = False
) -> DataFrame:
    """Bucket ``rows`` so that a cogroup with a table under ``repartition(n_tasks, key)`` shuffles only that table."""
    return materialize_bucketed(rows, [key], n_tasks, dealt=dealt)


def lookup_join_all(
    rows: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    on: str,
    keys_from: DataFrame | None = None,
    count: str | None = None,
) -> DataFrame:
    """Left-join several lookup tables on one non-null key, shuffling ``rows`` at most once.

    ``count`` optionally names a column in one of the tables that holds each key's frequency. Rows with the most
    frequent keys then skip the shuffle regardless of table size, at the cost of scanning ``rows`` twice.
    """
    if all(map(fits_broadcast, lookup_dfs)) and all(map(fits_decoded, lookup_dfs)):
        return reduce(
            lambda acc, df: acc.join(broadcast(df), on, "left"), lookup_dfs, rows
        )
    combined = reduce(lambda acc, df: acc.join(df, on, "full"), lookup_dfs)
    if count is None:
        return lookup_join(rows, combined, on, keys_from=keys_from)
    tiered_join = TieredLookupJoin(
        materialize(combined), on, f"coalesce({quoted(count)}, 0)"
    )
    return tiered_join.attach_common(
        tiered_join.attach_rare(rows, rows if keys_from is None else keys_from)
    )


def prevent_unsafe_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if ``df`` is small on disk but large once decoded, so Spark won't auto-broadcast it."""
    return df.hint("merge") if fits_broadcast(df) and not fits_decoded(df) else df


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    null_safe: bool,
) -> DataFrame:
    """Join on columns with the same name on both sides, keeping one copy of each join key."""
    keys = _as_list(on)
    if not null_safe:
        return left.join(right, keys, how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    lookup_df: DataFrame, rows: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter a large ``lookup_df`` to the join keys of a small, materialized ``rows`` with a broadcast semi join."""
    keys_df = rows.select(_as_list(on))
    if fits_broadcast(lookup_df) or not (
        fits_broadcast(keys_df) and fits_decoded(keys_df)
    ):
        return lookup_df
    return lookup_df.join(broadcast(keys_df), keys_df.columns, "left_semi")


def heavy_keys(rows: DataFrame, key: str, limit: int) -> DataFrame | None:
    """Materialize the keys estimated to exceed ``limit`` rows, with the ``n_shards`` each needs; None if there are none."""
    sampled = rows.select(key).sample(SAMPLE_FRACTION, seed=0)
    shard_counts = sampled.groupBy(key).agg(
        *named_exprs(n_shards=f"ceil(count(*) / {double(SAMPLE_FRACTION * limit)})")
    )
    hot_keys = materialize(shard_counts.filter("n_shards > 1"))
    return None if hot_keys.isEmpty() else hot_keys


def find_skewed_keys(rows: DataFrame, key: str, n_rows: int) -> DataFrame | None:
    """Return the ``heavy_keys`` that exceed ``ROWS_PER_TASK``, skipping the scan if all ``n_rows`` fit in one task."""
    return heavy_keys(rows, key, ROWS_PER_TASK) if n_rows > ROWS_PER_TASK else None


def repartition_by_key(
    rows: DataFrame, key: str, n_rows: int, keys_from: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with ``n_rows`` to bound per-task aggregation memory.

    Grouping or joining on the key then needs no further shuffle, unless a skewed key had to be salted across several
    partitions. See ``lookup_join`` for ``keys_from``.
    """
    keys_from = rows if keys_from is None else keys_from
    n_tasks = get_uncapped_task_count(rows.sparkSession, n_rows)
    skewed_keys = find_skewed_keys(keys_from, key, n_rows)
    if skewed_keys is None:
        return rows.repartition(n_tasks, key)
    with_salt_counts = lookup_join(
        rows, skewed_keys.toDF(key, SALT_COLUMN), key, keys_from=keys_from
    )
    salted = _with_salt(with_salt_counts, coalesce(SALT_COLUMN, lit(1)))
    return salted.repartition(n_tasks, key, SALT_COLUMN).select(
        *map(quoted, rows.columns)
    )


def _salt_count_expr(
    rows: DataFrame, keys: list[str], key_counts: DataFrame | None
) -> Column | None:
    """Build an expression for the number of salts that a row's key needs, or return None if there are no hot keys.

    A key is hot if it would fill more than half a shuffle partition, so there are fewer than two hot keys per partition
    on average.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    max_hot_keys = 2 * get_shuffle_parallelism(rows.sparkSession)
    if key_counts is None:
        sampled = rows.select(*named_exprs(key=key_hash)).sample(
            SAMPLE_FRACTION, seed=0
        )
        counts = sampled.rollup("key").agg(
            *named_exprs(n=f"count(*) / {double(SAMPLE_FRACTION)}")
        )
    else:
        counts = key_counts.select(*named_exprs(key=key_hash), "n").union(
            key_counts.selectExpr("NULL", "sum(n)")
        )
    top_counts = dict(
        counts.orderBy(desc("n"), "key").limit(max_hot_keys + 1).collect()
    )
    hot_key_threshold = max(
        (top_counts.pop(None, 0) or 0) / max_hot_keys,
        MIN_SAMPLED_ROWS / SAMPLE_FRACTION,
    )

    keys_by_salt_count: dict[int, list[str]] = {}
    for key, count in top_counts.items():
        if count > hot_key_threshold:
            keys_by_salt_count.setdefault(
                2 ** int(count / hot_key_threshold).bit_length(), []
            ).append(f"{key}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hot_keys)}) THEN {n_salts}"
        for n_salts, hot_keys in keys_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _with_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    """Add a salt that is deterministic across task retries. Hashing the partition ID spreads out duplicate rows."""
    integer_cols = [
        name for name, data_type in rows.dtypes if data_type in ("int", "bigint")
    ]
    return rows.withColumn(
        SALT_COLUMN,
        pmod(xxhash64(spark_partition_id(), *integer_cols), n_salts).cast("int"),
    )


def _replicate_per_salt(
    lookup_df: DataFrame, rows: DataFrame, keys: list[str], n_salts: Column
) -> DataFrame:
    """Replicate lookup rows per salt. Hot keys are matched by hash, so keys are first cast to their types in ``rows``."""
    cast_df = lookup_df.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    return cast_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), n_salts - 1)))


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
