"""Connected components of the bipartite user-movie graph, in which every rating is an edge.

Uses iterative randomized contraction: each node merges into the neighbour with the lowest pseudo-random priority
(Boegeholz et al., "In-database connected component analysis", 2020). The edge set shrinks as it proceeds, and even a
long chain needs only logarithmically many contractions. No step collects a node's neighbours in a single task.
"""

from itertools import count

from pyspark.sql import DataFrame

from starsift.functions.expressions import named_exprs
from starsift.operators.joins import lookup_join
from starsift.sources.scratch import materialize, release
from starsift.sources.sizes import materialize_for_size_check

# Reusing a seed for a few contractions collapses high-degree nodes quickly; reseeding keeps chains shrinking.
CONTRACTIONS_PER_SEED = 3


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return every user and movie with its ``component``, identified by its smallest movie id, and component size."""
    links = ratings.select("user_id", "movie_id")

    # Merge each user into one of their movies first, which leaves a much smaller movie-only graph.
    user_labels = materialize(
        links.groupBy("user_id").agg(*named_exprs(label="min(movie_id)"))
    )
    edges = _normalize_edges(
        lookup_join(links, user_labels, "user_id").select(
            *named_exprs(a="label", b="movie_id")
        )
    )
    movies = links.select("movie_id").distinct()
    nodes = user_labels.selectExpr("'user' AS node_type", "user_id AS node_id", "label")
    nodes = nodes.union(movies.selectExpr("'movie'", "movie_id", "movie_id"))

    labelled = materialize(_relabel(nodes, label_connected_components(edges)))
    component_sizes = labelled.groupBy("label").agg(
        *named_exprs(
            component="min(node_id) FILTER (WHERE node_type = 'movie')",
            n_users="count_if(node_type = 'user')",
            n_movies="count_if(node_type = 'movie')",
        )
    )
    return lookup_join(
        labelled, materialize_for_size_check(component_sizes), "label"
    ).drop("label")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edge list to a ``label``, the representative node of its component."""
    edges = materialize(edges)
    merge_maps = []
    for contraction in count():
        merge_maps.append(
            materialize(
                _find_merge_targets(edges, seed=contraction // CONTRACTIONS_PER_SEED)
            )
        )
        remapped = edges
        for endpoint in ("a", "b"):
            remapped = lookup_join(
                remapped,
                merge_maps[-1].toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                keys_from=edges,
            )
        prev_edges = edges
        edges = materialize(
            _normalize_edges(remapped.select(*named_exprs(a="new_a", b="new_b")))
        )
        release(prev_edges)
        if edges.isEmpty():
            break
    release(edges)

    # Compose the mappings in reverse, from the smallest table to the largest, so each is processed only once.
    labels = merge_maps.pop()
    while merge_maps:
        relabel_inputs = merge_maps.pop(), labels
        labels = materialize(_relabel(*relabel_inputs))
        release(*relabel_inputs)
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Set each ``node``'s ``label`` to the lowest-priority node among itself and its neighbours."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
    candidate_sql = (
        f"IF(xxhash64({seed}, neighbor) < xxhash64({seed}, node), neighbor, node)"
    )
    candidates = adjacency.select("node", *named_exprs(offer=candidate_sql))
    return candidates.groupBy("node").agg(
        *named_exprs(label=f"min_by(offer, xxhash64({seed}, offer))")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(*named_exprs(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _relabel(df: DataFrame, label_map: DataFrame) -> DataFrame:
    """Map each ``label`` through ``label_map``, leaving unmatched labels unchanged."""
    joined = lookup_join(df, label_map.toDF("label", "later"), "label")
    return joined.selectExpr(
        *[
            "coalesce(later, label) AS label" if name == "label" else name
            for name in df.columns
        ]
    )
