from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from starsift import session
from starsift.operators import joins
from starsift.operators.joins import (
    TieredLookupJoin,
    repartition_by_key,
    heavy_keys,
    lookup_join,
    lookup_join_all,
    prefilter_by_keys,
)
from starsift.session import settings
from starsift.sources.scratch import materialize
from starsift.sources.sizes import fits_broadcast, estimate_size_bytes
from tests.support import get_executed_plan, collect_sorted_rows

N_ROWS = 90_000


def make_skewed_df(spark, hot_key):
    """Build a skewed DataFrame in which a third of the rows are duplicates with key ``hot_key``."""
    columns = [
        f"IF(id % 3 = 0, {hot_key}, id % 1000) AS key",
        "IF(id % 3 = 0, 0, id) AS payload",
    ]
    return spark.range(N_ROWS, numPartitions=24).selectExpr(*columns)


def table(spark):
    """Build a lookup table with half of the join keys plus null. Its keys are int, while the skewed side's are bigint."""
    return spark.range(-1, 500).selectExpr(
        "int(nullif(id, -1)) AS key", "id * 10 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_join, how):
    skewed_df = make_skewed_df(spark, hot_key=7)
    assert collect_sorted_rows(
        lookup_join(skewed_df, table(spark), "key", how)
    ) == collect_sorted_rows(skewed_df.join(table(spark), "key", how))


def test_null_hot_key_matches_only_when_null_safe(spark, either_join):
    skewed_df = make_skewed_df(spark, hot_key="NULL")
    for null_safe, expected_value in ((True, -10), (False, None)):
        joined_df = lookup_join(skewed_df, table(spark), "key", null_safe=null_safe)
        assert collect_sorted_rows(
            joined_df.filter("key IS NULL").groupBy("value").count()
        ) == [(expected_value, N_ROWS // 3)]


def test_hot_key_is_spread_across_partitions(spark, no_broadcast):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(make_skewed_df(spark, hot_key=7), table(spark), "key")
        partition_sizes = (
            joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert max(row["count"] for row in partition_sizes) < N_ROWS / 4


def test_salt_is_deterministic_after_shuffle_output_loss(spark, no_broadcast):
    """Run half of the join tasks, drop all shuffle output, then run the rest against the recomputed output."""
    sc = spark.sparkContext
    skewed_df = make_skewed_df(spark, hot_key=7).repartition(6, "payload")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rdd = lookup_join(skewed_df, table(spark), "key").rdd
        partition_ids = list(range(joined_rdd.getNumPartitions()))
        actual = sc.runJob(joined_rdd, list, partition_ids[::2])
        sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            sc.getConf().get("spark.executor.id")
        )
        actual += sc.runJob(joined_rdd, list, partition_ids[1::2])
    assert Counter(actual) == Counter(
        skewed_df.join(table(spark), "key", "left").collect()
    )


def test_only_tables_under_the_threshold_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(make_skewed_df(spark, hot_key=7), table(spark), "key")
    )


@pytest.mark.parametrize(
    "value",
    [
        "repeat('Long ', 600)",
        "array_repeat(1D, 400)",
        "array(struct(map(1, repeat('Long ', 600))))",
    ],
)
def test_highly_compressed_table_is_not_broadcast(spark, value):
    long_values_df = materialize(
        spark.range(50_000).selectExpr("id AS key", f"{value} AS value")
    )
    assert fits_broadcast(long_values_df)
    keys_df = spark.range(3).toDF("key")
    for joined_df in (
        lookup_join(keys_df, long_values_df, "key"),
        lookup_join_all(keys_df, [long_values_df], "key"),
    ):
        assert joined_df.filter("value IS NOT NULL").count() == 3
        assert "Broadcast" not in get_executed_plan(joined_df)


def test_precomputed_key_counts_enable_salting_without_scanning_input(
    spark, no_broadcast
):
    skewed_df = make_skewed_df(spark, hot_key=7)
    key_counts = materialize(skewed_df.groupBy("key").agg(count("*").alias("n")))
    fail_on_scan_df = skewed_df.filter("raise_error('the rows were read') IS NULL")
    assert "_salt" in get_executed_plan(
        lookup_join(fail_on_scan_df, table(spark), "key", key_counts=key_counts)
    )


def test_lookup_join_all_keeps_keys_present_in_only_one_table(spark, either_join):
    lookup_dfs = [
        spark.range(0, 2).selectExpr("id", "'a' AS a"),
        spark.range(1, 3).selectExpr("id", "'b' AS b"),
    ]
    joined_df = lookup_join_all(spark.range(4), lookup_dfs, "id")
    assert collect_sorted_rows(joined_df) == [
        (0, "a", None),
        (1, "a", "b"),
        (2, None, "b"),
        (3, None, None),
    ]


def test_prefilter_keeps_rows_with_matching_keys(spark):
    assert collect_sorted_rows(
        prefilter_by_keys(spark.range(5_000_000), spark.range(-2, 2), "id")
    ) == [(0,), (1,)]


def test_heavy_key_shard_count_is_proportional_to_row_count(spark):
    [(key, n_shards)] = heavy_keys(
        make_skewed_df(spark, hot_key=7), "key", limit=3000
    ).collect()
    assert key == 7 and 8 <= n_shards <= 13
    assert heavy_keys(make_skewed_df(spark, hot_key=7), "key", limit=N_ROWS) is None


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_tiered_lookup_matches_plain_join_at_any_broadcast_threshold(spark, share):
    df = spark.range(5000).selectExpr("nullif(bigint(sqrt(id)), 3) AS key", "id")
    key_counts = materialize(
        df.filter("key != 9")
        .groupBy("key")
        .agg(count("*").alias("n"), F.max("id").alias("last"))
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                int(share * estimate_size_bytes(key_counts))
            )
        },
    ):
        tiered_join = TieredLookupJoin(key_counts, "key")
        rare_joined_df = tiered_join.attach_rare(df)
        assert collect_sorted_rows(
            tiered_join.attach_common(rare_joined_df.repartition("id"))
        ) == collect_sorted_rows(df.join(key_counts, "key", "left"))
        if share == 0.5:
            assert (
                0
                < rare_joined_df.filter(f"{joins.RARE_KEY_COLUMN} IS NOT NULL").count()
                < 0.4 * 5000
            )


def test_repartition_by_key_scales_with_row_count_and_splits_hot_key(spark):
    skewed_df = make_skewed_df(spark, hot_key=7)
    with patch.object(session, "ROWS_PER_TASK", 1000), patch.object(
        joins, "ROWS_PER_TASK", 1000
    ):
        repartitioned_df = repartition_by_key(skewed_df, "key", N_ROWS)
    partition_sizes = [
        n for _, n in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        repartitioned_df.columns == skewed_df.columns
        and sum(partition_sizes) == N_ROWS
        and max(partition_sizes) < N_ROWS / 10
    )
