"""Exact Jaccard similarity self-join using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

1. Similar sets are partitioned into groups, each stored with the union of its tokens. Groups are tight: the union is
   only slightly larger than the smallest member. Similar groups share a bucket of bounded size, called a ``shelf``.
2. The coarse matrix is an inverted index from tokens to shelves. With prefix filtering, a set probes only its rarest
   tokens, one of which every match must contain, so boilerplate shared by thousands of documents yields no candidates.
   A length filter also skips shelves whose members are all too large, given the tokens the set shares with any other.
3. A set's overlap with a group's union is an upper bound on its overlap with every member. The bound is first computed
   from sketches (rows of the fine matrix folded to a few bits per token), so this step shuffles only sketches.
4. A full set is shuffled only to shelves with a candidate group. There it is filtered against the exact unions and
   then verified against the members.

Sets that are similar to the same leader form a leader cluster (``family``), which is known to be connected. Shelves in
the same family are never compared, so a large cluster of near-duplicates takes linear time.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    flatten,
    inline,
    monotonically_increasing_id,
    posexplode,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from starsift.functions.expressions import named_exprs
from starsift.llm.rows import store
from starsift.llm.tight_groups import (
    GROUPS_TYPE,
    SKETCH_COMPRESSION_RATIO,
    find_candidate_groups,
    build_tight_groups,
)
from starsift.operators.joins import lookup_join
from starsift.sources.scratch import release, temporary_tables

# Target token count per shelf or query batch. Each set has a minimum weight, which also bounds the number of sets.
GROUP_TOKENS = 65_536
GROUP_SETS = 256

# Overlaps are computed by multiplying dense matrices with this many cells, few enough for float32 sums to be exact.
CELLS_PER_PRODUCT = 2**22

# A token that joins more shelf pairs than this is salted across a square grid of tiles.
PAIRS_PER_TILE = 2**18

NO_CLUSTER = -1


def assign_leader_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Materialize distinct ``sets`` with their first ``anchor`` and their leader cluster, ``family``.

    ``family`` is the node id of the anchor's leader if the set is similar to that leader, and ``NO_CLUSTER`` otherwise.
    """
    candidates = sets.select(
        "node", "oddness", posexplode("anchors").alias("choice", "anchor")
    )
    elected = candidates.groupBy("anchor").agg(
        *named_exprs(node="min(struct(oddness, node)).node", choice="min(choice)")
    )
    leader_sets = elected.where("choice = 0").join(sets, "node")
    leaders = store(
        leader_sets.select(
            "anchor",
            *named_exprs(leader="node", leader_size="size", leader_shingles="shingles"),
        )
    )

    overlap = "bigint(size(array_intersect(shingles, leader_shingles)))"
    is_similar = f"node = leader OR {100 + percent} * {overlap} >= {percent} * (size + leader_size)"
    with_leaders = lookup_join(
        sets.withColumn("anchor", expr("anchors[0]")), leaders, "anchor"
    )
    family_cols = named_exprs(family=f"IF({is_similar}, leader, {NO_CLUSTER})")
    labelled = with_leaders.select(
        "fingerprint", "node", "size", "shingles", "anchor", *family_cols
    )
    clustered = store(
        labelled.withColumn("label", expr(f"IF(family = {NO_CLUSTER}, node, family)"))
    )
    release(leaders)
    return clustered


def skip_leader_clustering(sets: DataFrame) -> DataFrame:
    """Prepare distinct ``sets`` for ``build_groups`` without clustering them, so that the search finds every link."""
    return sets.select(
        "*", *named_exprs(anchor="anchors[0]", family=f"{NO_CLUSTER}L", label="node")
    )


def build_groups(clustered: DataFrame, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Materialize one row per ``shelf`` with its tight ``groups``.

    A shelf holds sets from a single family, or unclustered sets that share an anchor.
    """
    keys = ["family", "cluster"]
    extra_cols = named_exprs(
        cluster=f"IF(family = {NO_CLUSTER}, anchor, 0)",
        weight=_weight_sql("size", group_tokens),
    )
    salted, skewed_keys = _split_skewed_keys(
        clustered.select("*", *extra_cols), keys, "fingerprint", group_tokens
    )
    buckets = salted.groupBy(*keys, "part").agg(
        *named_exprs(sets="collect_list(struct(node, label, size, shingles))")
    )

    def group_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.array(
                [build_tight_groups(sets.values) for sets in batch["sets"]], GROUPS_TYPE
            )
            yield pa.record_batch({"family": batch["family"], "groups": groups})

    schema = f"family bigint, groups {from_arrow_type(GROUPS_TYPE).simpleString()}"
    shelves = store(
        buckets.mapInArrow(group_sets, schema).withColumn(
            "shelf", monotonically_increasing_id()
        )
    )
    release(skewed_keys)
    return shelves


def find_spanning_links(
    shelves: DataFrame, percent: int, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Materialize a sparse edge list (``a``, ``b``) over labels, with the same connected components as all links."""
    return _search_links(
        shelves, percent, group_tokens, _build_spanning_edges, ["a", "b"]
    )


def find_all_links(
    shelves: DataFrame, percent: int, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Materialize every similar pair ``a`` < ``b`` with its intersection and union sizes.

    ``shelves`` must have been built without leader clustering.
    """
    return _search_links(
        shelves,
        percent,
        group_tokens,
        _build_all_edges,
        ["a", "b", "n_shared", "n_union"],
    )


def _search_links(
    shelves: DataFrame,
    percent: int,
    group_tokens: int,
    edge_fn: Callable,
    columns: list[str],
) -> DataFrame:
    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                _verify_group_members(*(column.values for column in tile), percent)
                for tile in zip(*batch.columns)
            )
            edges = np.hstack(
                [
                    np.empty((len(columns), 0), np.int64),
                    *(edge_fn(*result) for result in results if result),
                ]
            )
            yield pa.record_batch(list(edges[:, edges[0] != edges[1]]), columns)

    with temporary_tables() as temp_tables:
        routed = _route_queries(shelves, percent, group_tokens)
        wanted_sql = "array_distinct(flatten(collect_list(wanted)))"
        tiles = _build_query_tiles(
            routed, shelves, "node", group_tokens, wanted=wanted_sql
        )
        tiles = tiles.withColumn(
            "groups", expr("filter(groups, g -> array_contains(wanted, g.group))")
        )
        group_cols = named_exprs(
            token_union="array_distinct(flatten(groups.token_union))",
            members="flatten(groups.members)",
        )
        raw_edges = tiles.select("queries", *group_cols).mapInArrow(
            search_tiles, ", ".join(f"{c} bigint" for c in columns)
        )
        edges = store(raw_edges.distinct())
        temp_tables.remove(edges)
    return edges


def _build_query_tiles(
    routed: DataFrame, shelves: DataFrame, by: str, limit: int, **extra_aggs: str
) -> DataFrame:
    """Join each queried shelf to the ``queries`` routed to it, in batches with total ``weight`` of about ``limit``."""
    routed = store(routed)
    salted, skewed_keys = _split_skewed_keys(routed, ["shelf"], by, limit)
    batches = salted.groupBy("shelf", "part").agg(
        *named_exprs(queries="flatten(collect_list(queries))", **extra_aggs)
    )
    part_counts = store(
        routed.select("shelf")
        .distinct()
        .join(skewed_keys, "shelf", "left")
        .fillna(1, "n_parts")
    )
    replicated = shelves.join(part_counts, "shelf").withColumn(
        "part", explode(expr("sequence(0, n_parts - 1)"))
    )
    return batches.join(replicated.hint("merge"), ["shelf", "part"])


def _weight_sql(size: str, group_tokens: int) -> str:
    return f"greatest({size}, {group_tokens // GROUP_SETS})"


def _split_skewed_keys(
    rows: DataFrame, keys: Sequence[str], by: str, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each key into parts with total ``weight`` of about ``limit``. Return the salted rows and the split keys."""
    counts = rows.groupBy(*keys).agg(
        *named_exprs(
            n="count(*)", n_parts=f"least(ceil(sum(weight) / {limit}), count(*))"
        )
    )
    skewed_keys = store(counts.where("n_parts > 1"))
    joined = lookup_join(rows, skewed_keys.drop("n"), keys, key_counts=counts)
    return (
        joined.withColumn("part", expr(f"pmod(xxhash64({by}), coalesce(n_parts, 1))")),
        skewed_keys,
    )


def _prefix_tokens_sql(numerator: int, denominator: int) -> str:
    """Return SQL for the prefix of member ``m``, i.e. its rarest tokens.

    Any set that contains at least ``numerator / denominator`` of ``m`` must contain one of these tokens.
    """
    min_overlap = f"({numerator} * m.size + {denominator - 1}) DIV {denominator}"
    return (
        f"slice(m.shingles, 1, int(greatest(size(m.shingles) - {min_overlap} + 1, 0)))"
    )


def _route_queries(shelves: DataFrame, percent: int, group_tokens: int) -> DataFrame:
    """Route each set, as ``queries``, to every ``shelf`` where its sketch finds candidate groups (``wanted``)."""

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shelf, queries, groups in zip(*batch.columns):
                nodes, group_ids = find_candidate_groups(
                    queries.values, groups.values, percent
                )
                if len(nodes):
                    yield pa.record_batch(
                        {
                            "shelf": pa.repeat(shelf, len(nodes)),
                            "node": nodes,
                            "wanted": group_ids,
                        }
                    )

    summaries = shelves.withColumn(
        "groups", transform("groups", lambda g: g.dropFields("token_union", "members"))
    )
    sketches = _route_sketches(
        shelves.withColumn("members", flatten("groups.members")), percent, group_tokens
    )
    tiles = _build_query_tiles(
        sketches, summaries, "query_shelf", SKETCH_COMPRESSION_RATIO * group_tokens
    )
    candidates = tiles.select("shelf", "queries", "groups").mapInArrow(
        filter_by_sketch, "shelf long, node long, wanted array<long>"
    )

    sets = shelves.select(inline(flatten("groups.members"))).hint("merge")
    query_cols = named_exprs(
        queries="array(struct(label, size, shingles))",
        weight=_weight_sql("size", group_tokens),
    )
    return (
        store(candidates)
        .join(sets, "node")
        .select("shelf", "node", "wanted", *query_cols)
    )


def _route_sketches(shelves: DataFrame, percent: int, group_tokens: int) -> DataFrame:
    """Return the query sketches for each (``query_shelf``, ``shelf``) pair matched by the coarse matrix.

    The larger set of a similar pair is the query. The overlap covers a larger fraction of the smaller set, so the
    indexed side needs a shorter prefix.
    """
    probe_prefix = _prefix_tokens_sql(percent, 100)
    index_prefix = _prefix_tokens_sql(2 * percent, 100 + percent)
    max_match_size = f"{100 + percent}L * size(m.shingles) DIV {percent} - m.size"

    def explode_prefixes(prefix: str, **summary: str) -> DataFrame:
        tokens = named_exprs(
            token=f"explode(array_distinct(flatten(transform(members, m -> {prefix}))))"
        )
        return shelves.select("*", *named_exprs(**summary)).select(
            "shelf", "family", *summary, *tokens
        )

    index = explode_prefixes(index_prefix, smallest="array_min(members.size)")
    probes = explode_prefixes(
        probe_prefix, reach=f"array_max(transform(members, m -> {max_match_size}))"
    )
    probes, index = _salt_common_tokens(probes, index)
    probes = probes.withColumnsRenamed(
        {"shelf": "query_shelf", "family": "query_family"}
    )
    keys = ["token", "tile"]
    # Join to a token's families first and to their shelves second, to avoid enumerating shelf pairs within a family.
    family_matches = probes.join(
        index.groupBy(*keys, "family").agg(*named_exprs(least="min(smallest)")), keys
    )
    cross_family = family_matches.where(
        f"least <= reach AND (family = {NO_CLUSTER} OR family != query_family)"
    )
    routes = cross_family.join(index, [*keys, "family"]).where("smallest <= reach")
    routes = routes.groupBy("query_shelf", "shelf", "smallest").agg(
        *named_exprs(tokens="collect_set(token)")
    )

    query_shelves = shelves.select("members", *named_exprs(query_shelf="shelf")).hint(
        "merge"
    )
    query_members = f"filter(members, m -> smallest <= {max_match_size} AND arrays_overlap({probe_prefix}, tokens))"
    queries = f"transform({query_members}, m -> struct(m.node, m.size, size(m.shingles) AS n_common, m.sketch))"
    routed = routes.join(query_shelves, "query_shelf").select(
        "query_shelf", "shelf", *named_exprs(queries=queries)
    )
    weight = (
        f"aggregate(queries, 0L, (n, m) -> n + {_weight_sql('m.size', group_tokens)})"
    )
    return routed.withColumn("weight", expr(weight))


def _salt_common_tokens(
    probes: DataFrame, index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` salt to both sides of the join, spreading each skewed token over a square grid.

    A probe is replicated across one row of its token's grid, and an index entry across one column.
    """
    sides = probes.selectExpr("token", "family", "1 AS asks").union(
        index.selectExpr("token", "family", "0")
    )
    counts = sides.groupBy("token", "family").agg(
        *named_exprs(asking="double(sum(asks))", asked="sum(1 - asks)")
    )
    n_pairs = (
        f"sum(asking) * sum(asked) - sum(IF(family = {NO_CLUSTER}, 0, asking * asked))"
    )
    grid_aggs = named_exprs(
        side=f"ceil(sqrt(({n_pairs}) / {PAIRS_PER_TILE}))",
        n="bigint(sum(asking + asked))",
    )
    grids = store(counts.groupBy("token").agg(*grid_aggs).where("side > 1"))

    def replicate(entries: DataFrame, tile_sql: str) -> DataFrame:
        joined = lookup_join(
            entries, grids.drop("n"), "token", key_counts=grids
        ).fillna(1, "side")
        salted = joined.select(
            "*",
            *named_exprs(
                own="pmod(xxhash64(shelf), side)",
                other="explode(sequence(0L, side - 1))",
            ),
        )
        return salted.select(*entries.columns, *named_exprs(tile=tile_sql))

    return replicate(probes, "own * side + other"), replicate(
        index, "other * side + own"
    )


class _Sets(NamedTuple):
    """Sets as a sparse (COO) binary matrix, with one column per token in a group's union."""

    labels: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def over(cls, union: np.ndarray, sets: pa.StructArray) -> "_Sets":
        shingles = sets.field("shingles")
        tokens = shingles.flatten().to_numpy()
        rows = np.repeat(np.arange(len(sets)), shingles.value_lengths().to_numpy())
        columns = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
        in_union = union[columns] == tokens
        return cls(
            sets.field("label").to_numpy(),
            sets.field("size").to_numpy(),
            rows[in_union],
            columns[in_union],
        )

    def dense(self, start: int, stop: int) -> np.ndarray:
        in_range = (self.columns >= start) & (self.columns < stop)
        matrix = np.zeros((len(self.sizes), stop - start), np.float32)
        matrix[self.rows[in_range], self.columns[in_range] - start] = 1
        return matrix


def _verify_group_members(
    asking: pa.StructArray,
    token_union: pa.Array,
    member_sets: pa.StructArray,
    percent: int,
) -> tuple | None:
    """Filter the query sets in ``asking`` against the token union, then compute their exact overlap with each member.

    Returns the remaining queries, the members, their overlap matrix and a mask of the similar pairs, or ``None`` if no
    query passes the filter.
    """
    union = np.sort(token_union.to_numpy())
    queries = _Sets.over(union, asking)
    is_candidate = (
        100 * np.bincount(queries.rows, minlength=len(asking))
        >= percent * queries.sizes
    )
    if not is_candidate.any():
        return None

    queries = _Sets.over(union, asking.filter(is_candidate))
    members = _Sets.over(union, member_sets)
    overlaps = np.zeros((len(queries.sizes), len(members.sizes)), np.int64)
    step = CELLS_PER_PRODUCT // sum(overlaps.shape)
    for start in range(0, len(union), step):
        stop = min(start + step, len(union))
        overlaps += (queries.dense(start, stop) @ members.dense(start, stop).T).astype(
            np.int64
        )
    linked = (100 + percent) * overlaps >= percent * np.add.outer(
        queries.sizes, members.sizes
    )
    return queries, members, overlaps, linked


def _build_all_edges(
    queries: _Sets, members: _Sets, overlaps: np.ndarray, linked: np.ndarray
) -> np.ndarray:
    rows, columns = np.nonzero(linked)
    endpoints = np.sort([queries.labels[rows], members.labels[columns]], axis=0)
    n_shared = overlaps[rows, columns]
    return np.array(
        [*endpoints, n_shared, queries.sizes[rows] + members.sizes[columns] - n_shared]
    )


def _build_spanning_edges(
    queries: _Sets, members: _Sets, overlaps: np.ndarray, linked: np.ndarray
) -> np.ndarray:
    """Connect each linked query and member to the first member of its component, rather than emitting every link."""
    rows = linked.any(axis=1)
    columns = linked.any(axis=0)
    linked = linked[np.ix_(rows, columns)]
    query_labels = queries.labels[rows]
    member_labels = members.labels[columns]
    n = len(member_labels)
    roots = np.arange(n)
    while True:
        query_roots = np.where(linked, roots, n).min(axis=1, initial=n)
        new_roots = np.where(linked, query_roots[:, None], n).min(axis=0, initial=n)
        if np.array_equal(new_roots, roots):
            return np.array(
                [
                    np.concatenate([query_labels, member_labels]),
                    member_labels[np.concatenate([query_roots, roots])],
                ]
            )
        roots = new_roots[new_roots]
