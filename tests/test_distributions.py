import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from starsift.operators import quantiles
from starsift.operators.distributions import BoxPlot, histogram
from starsift.operators.ranking import rank_all, top_k, top_k_per_group
from starsift.session import settings
from tests.support import make_df, get_executed_plan, collect_sorted_rows


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_values_df(spark, values):
    return make_df(spark, [("a", value) for value in values], "g string, x double")


def test_quantiles_match_numpy_across_partitions_and_ranges(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(quantiles, "VALUES_PER_RANGE", 4)
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(1002)],
        "tied": [float(rng.randint(1, 4)) for _ in range(300)],
        "single": [2.5],
        None: [1.0, 9.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    rows += [("spread", None), ("tied", float("nan")), ("void", float("inf"))]
    probabilities = {
        "least": 0.0,
        "low": 0.1,
        "middle": 0.5,
        "high": 0.75,
        "greatest": 1.0,
    }

    counts = quantiles.count_values(
        make_df(spark, rows, "g string, x double"), "x", ["g"]
    )
    actual = {
        row[0]: row[1:]
        for row in quantiles.exact_quantiles(counts, probabilities, ["g"]).collect()
    }
    expected = {
        group: np.quantile(values, list(probabilities.values()))
        for group, values in groups.items()
    }
    assert actual == {
        group: pytest.approx(values) for group, values in expected.items()
    }


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0, 1, 2, 3, 4], [(0, -1, 1, 2), (1, 1, 3, 2), (2, 3, 5, 1)]),
        ([0, 4, None, float("nan")], [(0, -1, 1, 1), (1, 1, 3, 0), (2, 3, 5, 1)]),
        ([2, 2], [(0, 2, 2, 2)]),
        ([], []),
    ],
    ids=["closed on the right", "empty bin", "constant", "no values"],
)
def test_histogram(spark, values, expected):
    assert (
        collect_sorted_rows(histogram(make_values_df(spark, values), "x", bins=3))
        == expected
    )


def test_whiskers_end_at_observed_values(spark, either_join):
    plot = BoxPlot(make_values_df(spark, [1, 2, 3, 10, None]), "g", "x")
    assert collect_sorted_rows(plot.statistics()) == [
        ("a", 4, 1, 1.75, 2.5, 4.75, 3, 1)
    ]
    assert collect_sorted_rows(plot.outliers()) == [("a", 10, "high")]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    assert (
        BoxPlot(make_values_df(spark, [0.1, 0.1, 0.2, 0.3, 0.6]), "g", "x")
        .outliers()
        .isEmpty()
    )


def test_rank_all_numbers_rows_across_partitions(spark, many_partitions):
    df = spark.range(5000).selectExpr("id", "id * 7919 % 13 AS score")
    ranked = rank_all(df, [desc("score"), "id"]).collect()
    assert [
        row.place for row in sorted(ranked, key=lambda row: (-row.score, row.id))
    ] == list(range(1, 5001))


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    overall_df = top_k(df, [desc("id")], 2)
    grouped_df = top_k_per_group(df, "parity", ["id"], 2)
    assert "TakeOrderedAndProject" in get_executed_plan(overall_df)
    assert "row_number(), 2, Partial" in get_executed_plan(grouped_df)
    assert collect_sorted_rows(overall_df) == [(98, 0, 2), (99, 1, 1)]
    assert collect_sorted_rows(grouped_df) == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 0, 2),
        (3, 1, 2),
    ]
