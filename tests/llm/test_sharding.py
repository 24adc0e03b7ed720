import random
from collections import Counter
from functools import cache
from unittest.mock import patch

import numpy as np
import pytest

from starsift.llm import sharding
from starsift.llm.sharding import GroupBoundaries, assign_shards, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_docs_df,
    with_edge_case_rows,
)


def min_max_shard_size(sizes, n_shards):
    @cache
    def solve(start, shards_left):
        if shards_left == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), solve(end, shards_left - 1))
            for end in range(start, len(sizes) + 1)
        )

    return solve(0, n_shards)


@pytest.mark.parametrize(
    "n_groups, n_shards, n_hot",
    [(200, 7, 0), (120, 12, 150), (9, 8, 3), (3, 5, 0), (20, 1, 0)],
)
def test_contiguous_partitioning_minimizes_largest_shard(
    spark, n_groups, n_shards, n_hot
):
    rng = random.Random(n_groups)
    keys = [
        *range(n_groups),
        *rng.choices(range(n_groups), k=n_groups // 2),
        *[n_groups // 2] * n_hot,
    ]
    rows = [(i, key, int(rng.lognormvariate(4, 1)) + 1) for i, key in enumerate(keys)]
    docs = make_docs_df(spark, rows, "doc_id bigint, site int, bytes int")
    assigned = assign_shards(
        docs, n_shards, group="site", size="bytes", min_page_rows=1
    )
    assigned = assigned.orderBy("site", "doc_id").collect()

    group_sizes = Counter()
    shard_sizes = Counter()
    next_slot = Counter()
    for row in assigned:
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
        group_sizes[row.site] += row.bytes
        shard_sizes[row.shard] += row.bytes
    assert len(assigned) == len(rows)
    assert [row.shard for row in assigned] == sorted(row.shard for row in assigned)
    assert len({(row.site, row.shard) for row in assigned}) == n_groups
    assert list(shard_sizes) == list(range(min(n_shards, n_groups)))
    assert max(shard_sizes.values()) == min_max_shard_size(
        list(group_sizes.values()), n_shards
    )


def test_page_fetch_scans_small_fraction_of_groups(spark):
    original_groups_in = GroupBoundaries.groups_in
    scan_row_counts = []
    n_rows = 300_000

    def record_scan(boundaries, pages):
        groups = original_groups_in(boundaries, pages)
        groups.collect()
        scan = groups._jdf.queryExecution().executedPlan().collectLeaves().head()
        scan_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return groups

    docs = spark.range(n_rows).selectExpr("id AS doc_id")
    with patch.object(GroupBoundaries, "groups_in", record_scan), patch.object(
        sharding, "ROWS_PER_FILE", 110_000
    ):
        assigned = assign_shards(docs, 2, group="doc_id", size="1")
    assert dict(assigned.groupBy("shard").count().collect()) == {
        0: n_rows / 2,
        1: n_rows / 2,
    }
    assert 0 < max(scan_row_counts) < n_rows / 5


def test_page_fetch_is_exact_when_page_count_exceeds_max_ranges(spark):
    boundaries = GroupBoundaries(
        spark.range(3000).selectExpr("id AS first", "1L AS size"), 3000, page_rows=3
    )
    pages = sorted(random.Random(1).sample(range(1000), 3 * sharding.MAX_RANGES))
    actual = sorted(
        row.first for row in boundaries.groups_in(np.array(pages)).collect()
    )
    assert actual == [3 * page + row for page in pages for row in range(3)]


def test_writes_edge_case_rows_once_and_colocates_identical_texts(spark, tmp_path):
    rows = with_edge_case_rows(["first", "second", "long " * 100_000])
    assigned = assign_shards(
        make_docs_df(spark, rows).selectExpr("*", "'old' AS shard"), 4
    )
    assert assigned.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "shard",
        "slot",
    ]
    write_shards(assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:2] for row in written) == Counter(rows)
    assert len({(row.shard, row.slot) for row in written}) == len(rows)
    assert len({(row.text or "", row.shard) for row in written}) == len(
        {text or "" for _, text in rows}
    )
