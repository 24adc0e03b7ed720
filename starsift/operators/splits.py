"""Split ratings so that models are evaluated only on users and movies present in the training set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, posexplode

from starsift.functions.expressions import named_exprs
from starsift.operators.joins import lookup_join
from starsift.operators.sampling import mark_stratified_sample
from starsift.sources.scratch import materialize, materialize_partitions, release

HOLDOUT_SHARE = 0.1
VALIDATION_SHARE = 0.2
HOLDOUT_SEED = 1
VALIDATION_SEED = 2


def coverage_label(user_is_new: str, movie_is_new: str) -> str:
    """Build a SQL expression that maps two SQL conditions to 'known', 'new_user', 'new_movie' or 'both_new'."""
    return f"""
        CASE WHEN {user_is_new} AND {movie_is_new} THEN 'both_new'
             WHEN {user_is_new} THEN 'new_user'
             WHEN {movie_is_new} THEN 'new_movie'
             ELSE 'known' END"""


def with_coverage(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add a ``coverage`` label. The user and movie need not appear in the same training row to count as known."""
    flagged = df
    for key, training_ids in _distinct_training_ids(training).items():
        flagged = lookup_join(
            flagged,
            training_ids.withColumn(f"_has_{key}", lit(True)),
            key,
            keys_from=df,
        )
    coverage = coverage_label("_has_user_id IS NULL", "_has_movie_id IS NULL")
    return flagged.select(*df.columns, *named_exprs(coverage=coverage))


def filter_warm_start_rows(df: DataFrame, training: DataFrame) -> DataFrame:
    """Return the rows whose user and movie both appear in ``training``."""
    warm_start = df
    for key, training_ids in _distinct_training_ids(training).items():
        warm_start = lookup_join(
            warm_start, training_ids, key, "left_semi", keys_from=df
        )
    return warm_start.select(*df.columns)


def filter_cold_start_rows(df: DataFrame, training: DataFrame) -> DataFrame:
    """Return the rows that ``filter_warm_start_rows`` excludes, with a ``reason`` column."""
    return (
        with_coverage(df, training)
        .filter("coverage != 'known'")
        .withColumnRenamed("coverage", "reason")
    )


def append_cold_start_rows(training: DataFrame, withheld: DataFrame) -> DataFrame:
    """Append the cold-start rows of ``withheld`` to ``training``, flagging them with ``returned``."""
    cold_start = filter_cold_start_rows(withheld, training).drop("reason")
    return training.withColumn("returned", lit(False)).unionByName(
        cold_start.withColumn("returned", lit(True))
    )


def split_holdout(
    ratings: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Add ``stratum``, ``drawn`` and ``part`` ('dev' or 'holdout'). Sampled cold-start rows are reassigned to 'dev'."""
    return _assign_split_labels(
        mark_stratified_sample(ratings, fraction, seed),
        kept="dev",
        withheld="holdout",
        uncovered="dev",
    )


def split_validation(
    ratings: DataFrame, fraction: float = VALIDATION_SHARE, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Add ``stratum`` and ``part`` ('train' or 'validation'). Sampled cold-start rows are labelled 'dropped'."""
    return _assign_split_labels(
        mark_stratified_sample(ratings, fraction, seed),
        kept="train",
        withheld="validation",
        uncovered="dropped",
    ).drop("drawn")


def split_leave_last_out(ratings: DataFrame) -> DataFrame:
    """Flag each user's latest rating and its duplicates as ``drawn``, and add ``part`` as in ``split_holdout``.

    This prevents leakage from a user's future ratings into training. Null timestamps count as oldest, and ties are
    broken by highest movie ID, then highest rating. The latest rating is found by aggregation, so a user's ratings
    are never sorted or gathered in a single task.
    """
    recency_key = "struct(ts, movie_id, rating)"
    latest_per_user = materialize(
        ratings.groupBy("user_id").agg(
            *named_exprs(_latest=f"max({recency_key})", n="count(*)")
        )
    )
    joined = lookup_join(
        ratings, latest_per_user.drop("n"), "user_id", key_counts=latest_per_user
    )
    flagged = materialize(
        joined.select(*ratings.columns, *named_exprs(drawn=f"{recency_key} = _latest")),
        partition_by="drawn",
    )
    release(latest_per_user)
    return _assign_split_labels(
        flagged, kept="dev", withheld="holdout", uncovered="dev"
    )


def _distinct_training_ids(training: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct movie IDs and user IDs from one scan, each with its own size estimate for ``lookup_join``."""
    keys = ("movie_id", "user_id")
    id_dfs = materialize_partitions(
        training.select(posexplode(array(*keys))).distinct(), "pos", range(len(keys))
    )
    return {key: df.toDF(key) for key, df in zip(keys, id_dfs)}


def _assign_split_labels(
    flagged: DataFrame, *, kept: str, withheld: str, uncovered: str
) -> DataFrame:
    """Add the ``part`` label based on the ``drawn`` flag. The result is cheap to rescan, in full or by part.

    Only sampled rows go through the coverage joins and are materialized. The rest are filtered from the input, which
    is already materialized.
    """
    unsampled = flagged.filter("NOT drawn")
    sampled = materialize(flagged.filter("drawn"))
    split_label = named_exprs(
        part=f"IF(coverage = 'known', '{withheld}', '{uncovered}')"
    )
    labelled = materialize(
        with_coverage(sampled, unsampled).select(*flagged.columns, *split_label)
    )
    release(sampled)
    return unsampled.withColumn("part", lit(kept)).unionByName(labelled)
