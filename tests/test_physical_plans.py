"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from starsift.queries import exploration, modeling
from starsift.session import settings
from starsift.sources import delimited
from starsift.sources.incremental import IncrementalTable
from tests.support import make_df, get_executed_plan, collect_sorted_rows


def test_scan_prunes_columns_and_pushes_down_rating_filter(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(exploration.genre_combo_stats(spark, data_dir))
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == {
        "movie_id:bigint,rating:double",
        "movie_id:bigint,genres:string",
    }
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan


def test_ratings_are_aggregated_before_catalog_join(spark, data_dir, no_broadcast):
    plan = get_executed_plan(exploration.rated_movie_catalog(spark, data_dir))
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate(keys=[movie_id")
    assert plan.count("Exchange") == 2


def test_small_catalog_is_joined_without_shuffle(spark, data_dir):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        exploration.enrich_ratings(spark, data_dir)
    )


def test_scoring_broadcasts_only_year_tables_when_others_are_large(
    spark, data_dir, no_broadcast
):
    plan = get_executed_plan(modeling.probe_rmse(spark, data_dir))
    broadcast_joins = [
        line for line in plan.splitlines() if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and all("_year" in join for join in broadcast_joins)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "select", [delimited.accepted_ratings, delimited.rejected_ratings]
)
def test_parser_splits_each_line_once(spark, tmp_path, select):
    parsed_df = delimited.parse_rating_lines(delimited.read_lines(spark, str(tmp_path)))
    assert get_executed_plan(select(parsed_df)).count("split(") == 1


def test_small_change_does_not_shuffle_large_base_table(spark, tmp_path):
    schema = "id bigint, n bigint"
    table = IncrementalTable(spark, str(tmp_path), schema, ["id"], {"n": "sum(n)"})
    table.seed(spark.range(100_000).selectExpr("id", "1L AS n"))
    for _ in range(2):
        table.add(make_df(spark, [(5, 10), (-1, 10)], schema))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50KB"}):
        merged_df = table.read()
        assert re.search("BroadcastHashJoin .* LeftAnti", get_executed_plan(merged_df))
        assert collect_sorted_rows(merged_df.groupBy("n").count()) == [
            (1, 99_999),
            (20, 1),
            (21, 1),
        ]
