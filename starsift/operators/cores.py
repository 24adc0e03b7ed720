"""K-core filtering of ratings: iteratively prune users and movies below a minimum degree until all meet it.

The user-movie edges are materialized once and never rewritten. Each round only updates a degree table, subtracting the
edges of the nodes just pruned. Those nodes are soon few enough to broadcast, after which no edges are shuffled.
"""

from itertools import count, permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from starsift.functions.expressions import named_exprs
from starsift.operators.components import label_connected_components
from starsift.operators.joins import lookup_join
from starsift.sources.scratch import materialize, release, temporary_tables

MIN_DEGREE = 5

# From this round on, every power-of-two round prunes whole chains that would otherwise take one round per node.
FIRST_CASCADE_ROUND = 8

_NODE_TYPE_FILTERS = {"user_id": "is_user", "movie_id": "NOT is_user"}


def filter_k_core(
    ratings: DataFrame,
    min_user_movies: int = MIN_DEGREE,
    min_movie_users: int = MIN_DEGREE,
) -> DataFrame:
    """Filter ratings to the largest subgraph in which every user and movie has enough distinct neighbours.

    Adds those degrees as ``n_user_movies`` and ``n_movie_users``, and leaves the rows otherwise unchanged. Duplicates
    and re-ratings are all kept, but count once. The result may be empty, and the filter is idempotent.
    """
    links = materialize(ratings.select(*_NODE_TYPE_FILTERS).distinct())
    endpoints = links.selectExpr(
        "stack(2, true, user_id, false, movie_id) AS (is_user, id)"
    )
    members = materialize(
        endpoints.groupBy("is_user", "id").agg(*named_exprs(n="count(*)"))
    )
    degree_slack_sql = f"n - IF(is_user, {min_user_movies}, {min_movie_users})"
    for round_number in count(1):
        to_prune = materialize(members.filter(f"{degree_slack_sql} < 0"))
        if to_prune.isEmpty():
            break
        if round_number >= FIRST_CASCADE_ROUND and round_number.bit_count() == 1:
            release(to_prune)
            to_prune = _find_nodes_to_prune(
                links, members.withColumn("spare", expr(degree_slack_sql))
            )
        prev_members = members
        members = materialize(_without(members, to_prune, links))
        release(prev_members, to_prune)
    release(links, to_prune)

    core = base_ratings = ratings.drop("n_user_movies", "n_movie_users")
    for key, degree_col in zip(_NODE_TYPE_FILTERS, ("n_user_movies", "n_movie_users")):
        core = lookup_join(
            core,
            _select_nodes(members, key, **{degree_col: "n"}),
            key,
            "inner",
            keys_from=ratings,
        )
    return core.select(*base_ratings.columns, "n_user_movies", "n_movie_users")


def _select_nodes(members: DataFrame, key: str, **columns: str) -> DataFrame:
    return members.filter(_NODE_TYPE_FILTERS[key]).select(
        *named_exprs(**{key: "id"}, **columns)
    )


def _without(members: DataFrame, leaving: DataFrame, links: DataFrame) -> DataFrame:
    """Drop the ``leaving`` nodes and decrement their neighbours' degrees. Map-side sums avoid skew on popular movies."""
    deltas = members.withColumn("stays", lit(1)).union(
        leaving.selectExpr("is_user", "id", "0", "-1")
    )
    for key, neighbor_key in permutations(_NODE_TYPE_FILTERS):
        removed_links = lookup_join(
            links, _select_nodes(leaving, key), key, "left_semi"
        )
        deltas = deltas.union(
            removed_links.select(
                lit(neighbor_key == "user_id"), neighbor_key, lit(-1), lit(0)
            )
        )
    totals = deltas.groupBy("is_user", "id").agg(
        *named_exprs(n="sum(n)", stays="sum(stays)")
    )
    return totals.filter("stays = 1").drop("stays")


def _find_nodes_to_prune(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return nodes below their minimum degree, plus all connected to one via nodes at the minimum (``spare`` = 0)."""
    with temporary_tables() as temp_tables:
        candidates = materialize(
            members.filter("spare <= 0").withColumn(
                "node", monotonically_increasing_id()
            )
        )
        edges = lookup_join(
            links, _select_nodes(candidates, "user_id", a="node"), "user_id", "inner"
        )
        edges = lookup_join(
            edges,
            _select_nodes(candidates, "movie_id", b="node"),
            "movie_id",
            "inner",
            keys_from=links,
        )
        labelled = candidates.join(
            label_connected_components(edges.select("a", "b")), "node", "left"
        )
        labelled = materialize(labelled.withColumn("label", coalesce("label", "node")))
        labels_to_prune = materialize(
            labelled.filter("spare < 0").select("label").distinct()
        )
        nodes_to_prune = materialize(
            lookup_join(labelled, labels_to_prune, "label", "left_semi").select(
                "is_user", "id"
            )
        )
        temp_tables.remove(nodes_to_prune)
    return nodes_to_prune
