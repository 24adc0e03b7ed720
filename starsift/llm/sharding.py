"""Partition ordered groups of rows into shards, minimizing the size of the largest shard.

Binary search finds the minimum feasible capacity, using a greedy scan over the groups as the feasibility check.
A scan only needs individual group sizes near its split points. Groups are therefore aggregated into pages, and the
planner scans the page totals, fetching group sizes only for pages that contain a split. For n rows and k shards it
uses O(sqrt(n k)) memory and returns exactly the same result as a scan over all groups.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starsift.functions.expressions import named_exprs
from starsift.llm.arrays import counts_to_offsets
from starsift.llm.rows import wrap_rows, store
from starsift.operators.ranking import rank_all
from starsift.sources.scratch import release

N_SHARDS = 40

RECORD_SIZE_SQL = "coalesce(octet_length(text), 0) + 16"
TEXT_DIGEST_SQL = "unhex(sha2(coalesce(text, ''), 256))"

MIN_PAGE_ROWS = 512

# Groups are stored sorted, one file per ROWS_PER_FILE input rows. A fetch pushes down at most MAX_RANGES range filters.
ROWS_PER_FILE = 2**22
MAX_RANGES = 64


def assign_shards(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    *,
    group: str = TEXT_DIGEST_SQL,
    size: str = RECORD_SIZE_SQL,
    min_page_rows: int = MIN_PAGE_ROWS,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot`` (its position within the shard), both zero-based.

    Each shard is a contiguous range of whole groups in key order. The size of the largest shard is minimized, and
    within that capacity the shards are as balanced as the groups allow. Slots are consecutive, ordered by key and
    then ``doc_id``. A shard is empty only if there are fewer groups than shards.

    By default, rows are grouped by identical text, treating null as empty. Sorting and numbering are distributed even
    within a large group. Duplicate rows and rows with null IDs each get a slot. Existing ``shard`` and ``slot`` columns
    are replaced; other columns pass through. A very long text is never split and may fill a shard on its own. Empty
    input produces empty output.

    Args:
        group: SQL expression for the grouping key. Null is a valid key and sorts first.
        size: SQL expression for the row size. Nulls and values below 1 count as 1.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    columns = {"key": group, "doc_id": "doc_id", "size": f"greatest(bigint({size}), 1)"}
    rows = store(
        wrap_rows(
            docs,
            replacing=("shard", "slot"),
            **columns,
            copy="monotonically_increasing_id()",
        )
    )
    n_rows = rows.count()
    ranked = rank_all(rows, ["key", "doc_id", "copy"])
    groups = (
        ranked.groupBy("key")
        .agg(*named_exprs(first="min(place) - 1", size="sum(size)"))
        .drop("key")
    )
    partitioned = groups.repartitionById(
        n_rows // ROWS_PER_FILE + 1, expr(f"int(first DIV {ROWS_PER_FILE})")
    )
    groups = store(partitioned.sortWithinPartitions("first"))

    page_rows = max(math.isqrt(n_rows // n_shards), min_page_rows)
    splits = plan_shard_splits(GroupBoundaries(groups, n_rows, page_rows), n_shards)
    release(rows, groups)
    return _apply_shard_splits(ranked, splits)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new directory with one Parquet partition per shard. Large shards are written by multiple tasks."""
    sorted_df = sharded_df.repartition(
        "shard", expr(f"slot DIV {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


class GroupBoundaries:
    """Index of the byte offsets where a split is allowed. Page boundaries are loaded up front, the rest on demand."""

    def __init__(self, groups: DataFrame, n_rows: int, page_rows: int):
        self._groups = groups.withColumn("page", expr(f"first DIV {page_rows}"))
        self._page_rows = page_rows
        agg_exprs = named_exprs(
            first="min(first)",
            size="sum(size)",
            largest="max(size)",
            n_groups="count(*)",
        )
        pages = self._groups.groupBy("page").agg(*agg_exprs).toArrow().sort_by("page")
        self._pages = pages["page"].to_numpy()
        self._page_offsets = counts_to_offsets(pages["size"].to_numpy())
        self._page_groups = counts_to_offsets(pages["n_groups"].to_numpy())
        self._fetched = pages["n_groups"].to_numpy() == 1
        self._wanted: set[int] = set()
        # One column per known boundary, holding the number of bytes, rows and groups before it.
        self._known = np.array(
            [
                self._page_offsets,
                np.append(pages["first"].to_numpy(), n_rows),
                self._page_groups,
            ]
        )
        self.total = int(self._page_offsets[-1])
        self.n_groups = int(self._page_groups[-1])
        self.largest_group = int(pages["largest"].to_numpy().max(initial=0))

    def at_or_before(self, offset: int, hopeful: bool = True) -> int:
        """Return the last known boundary at or before ``offset``.

        If its page has not been fetched and ``hopeful`` is set, return ``offset`` itself as an optimistic estimate.
        """
        offset = min(offset, self.total)
        if self._is_open(offset) and hopeful:
            return offset
        return int(self._known[0, np.searchsorted(self._known[0], offset, "right") - 1])

    def at_or_after(self, offset: int) -> int:
        offset = min(max(offset, 0), self.total)
        return (
            offset
            if self._is_open(offset)
            else int(self._known[0, np.searchsorted(self._known[0], offset)])
        )

    def before_group(self, number: int) -> int:
        """Return the boundary preceded by ``number`` groups."""
        page = np.searchsorted(self._page_groups, number, "right") - 1
        self._is_open(int(self._page_offsets[page]))
        return int(self._known[0, np.searchsorted(self._known[2], number)])

    def rows_before(self, offset: int) -> int:
        return int(self._known[1, np.searchsorted(self._known[0], offset)])

    def exactly(self, scan: Callable[[], list[int]]) -> list[int]:
        """Rerun ``scan``, fetching missing pages in between, until its result no longer depends on estimates."""
        while True:
            self.forget_guesses()
            result = scan()
            if not self._wanted:
                return result
            self.fetch_guessed()

    def forget_guesses(self) -> None:
        self._wanted.clear()

    def fetch_guessed(self) -> None:
        """Fetch the boundaries of all pages that required an estimate, in a single Spark job."""
        pending_pages = np.array(sorted(self._wanted))
        fetched = self.groups_in(self._pages[pending_pages]).toArrow().sort_by("first")
        counts = np.diff(self._page_groups)[pending_pages]
        cum_sizes = counts_to_offsets(fetched["size"].to_numpy())
        starts = counts_to_offsets(counts)[:-1]
        offsets = cum_sizes[:-1] + np.repeat(
            self._page_offsets[pending_pages] - cum_sizes[starts], counts
        )
        group_indices = np.arange(fetched.num_rows) + np.repeat(
            self._page_groups[pending_pages] - starts, counts
        )
        known = np.hstack(
            [self._known, [offsets, fetched["first"].to_numpy(), group_indices]]
        )
        self._known = np.ascontiguousarray(known[:, np.argsort(known[0])])
        self._fetched[pending_pages] = True

    def groups_in(self, pages: np.ndarray) -> DataFrame:
        """Return the groups in ``pages``, which must be in ascending order.

        Range predicates on ``first`` let the file scan skip the widest gaps between pages.
        """
        widest_gaps = np.sort(np.argsort(-np.diff(pages))[: MAX_RANGES - 1])
        runs = np.split(pages * self._page_rows, widest_gaps + 1)
        range_filter = " OR ".join(
            f"first >= {run[0]} AND first < {run[-1] + self._page_rows}" for run in runs
        )
        return self._groups.filter(range_filter).filter(
            f"page IN ({', '.join(map(str, pages))})"
        )

    def _is_open(self, offset: int) -> bool:
        page = int(np.searchsorted(self._page_offsets, offset, "right")) - 1
        if offset >= self.total or self._fetched[page]:
            return False
        self._wanted.add(page)
        return True


def find_min_capacity(boundaries: GroupBoundaries, n_shards: int) -> int:
    """Return the smallest shard capacity at which greedy, in-order packing fits all groups."""

    def reaches_end(capacity: int, hopeful: bool) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.at_or_before(offset + capacity, hopeful)
        return offset == boundaries.total

    def is_feasible(capacity: int) -> bool:
        # A scan over known boundaries is a lower bound on the exact scan, and an optimistic scan is an upper bound.
        while not reaches_end(capacity, hopeful=False):
            boundaries.forget_guesses()
            if not reaches_end(capacity, hopeful=True):
                return False
            boundaries.fetch_guessed()
        return True

    avg_size = -(-boundaries.total // n_shards)
    low = max(avg_size, boundaries.largest_group)
    high = avg_size + boundaries.largest_group
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid + 1, high)
    return low


def plan_shard_splits(boundaries: GroupBoundaries, n_shards: int) -> list[int]:
    """Return the starting row offset of each shard, followed by the total row count.

    Filling every shard to capacity would leave the last ones underfilled. Each split instead targets an equal share
    of the remaining data, provided the later shards can still hold the rest and get at least one group each.
    """
    capacity = find_min_capacity(boundaries, n_shards)

    def compute_earliest_splits() -> list[int]:
        splits = [boundaries.total]
        for _ in range(n_shards - 1):
            splits.append(boundaries.at_or_after(splits[-1] - capacity))
        return splits[::-1]

    def compute_balanced_splits() -> list[int]:
        splits = [0]
        for shard, earliest in enumerate(lower_bounds):
            start = splits[-1]
            n_remaining = n_shards - shard - 1
            target = start + (boundaries.total - start) // (n_remaining + 1)
            nearest = min(
                boundaries.at_or_before(target),
                boundaries.at_or_after(target),
                key=lambda x: abs(x - target),
            )
            reserved_start = boundaries.before_group(
                min(
                    max(boundaries.n_groups - n_remaining, shard + 1),
                    boundaries.n_groups,
                )
            )
            latest = min(boundaries.at_or_before(start + capacity), reserved_start)
            splits.append(
                min(max(nearest, earliest, boundaries.at_or_after(start + 1)), latest)
            )
        return splits

    lower_bounds = boundaries.exactly(compute_earliest_splits)
    return [
        boundaries.rows_before(offset)
        for offset in boundaries.exactly(compute_balanced_splits)
    ]


def _apply_shard_splits(ranked: DataFrame, splits: list[int]) -> DataFrame:
    """Assign rows to shards with a binned range join on rank. The broadcast table has under three rows per shard."""
    bin_size = splits[-1] // len(splits) + 1
    shard_ranges = [
        {"stretch": bin_id, "shard": shard, "first": first, "stop": stop}
        for shard, (first, stop) in enumerate(zip(splits, splits[1:]))
        for bin_id in _overlapping_bins(first, stop, bin_size)
    ]
    schema = pa.schema(
        {
            "stretch": pa.int64(),
            "shard": pa.int32(),
            "first": pa.int64(),
            "stop": pa.int64(),
        }
    )
    ranges_df = ranked.sparkSession.createDataFrame(
        pa.Table.from_pylist(shard_ranges, schema)
    )
    joined = ranked.withColumn("stretch", expr(f"(place - 1) DIV {bin_size}")).join(
        broadcast(ranges_df), "stretch"
    )
    return joined.filter("place > first AND place <= stop").select(
        "row.*", "shard", *named_exprs(slot="place - 1 - first")
    )


def _overlapping_bins(first: int, stop: int, length: int) -> Iterable[int]:
    return range(first // length, (stop - 1) // length + 1) if stop > first else ()
