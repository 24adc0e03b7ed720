from collections import defaultdict

from starsift.operators.components import find_rating_components
from starsift.queries.exploration import rating_graph_components
from starsift.sources.tables import read_valid_ratings
from tests.support import make_df, collect_sorted_rows


def brute_force_components(edges):
    """Compute the expected connected-component rows using breadth-first search."""
    neighbors = defaultdict(set)
    for user, movie in edges:
        neighbors["user", user].add(("movie", movie))
        neighbors["movie", movie].add(("user", user))
    rows, unvisited = [], set(neighbors)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbors[node] & unvisited)
            unvisited -= neighbors[node]
        movie_ids = [
            node_id for node_type, node_id in component if node_type == "movie"
        ]
        rows += [
            (*node, min(movie_ids), len(component) - len(movie_ids), len(movie_ids))
            for node in component
        ]
    return sorted(rows)


def test_components_match_breadth_first_search(spark, any_dir):
    edges = [row[:2] for row in read_valid_ratings(spark, any_dir).collect()]
    assert collect_sorted_rows(
        rating_graph_components(spark, any_dir)
    ) == brute_force_components(edges)


def test_components_handle_long_chain_hub_and_overlapping_user_and_movie_ids(spark):
    chain = [(user, movie) for user in range(300) for movie in (user, user + 1)]
    hub = [(1000, movie) for movie in range(1001, 3000)]
    overlapping_ids = [(1001, 1000), (5000, 5000), (5000, 5000)]
    edges = chain + hub + overlapping_ids
    assert collect_sorted_rows(
        find_rating_components(make_df(spark, edges, "user_id bigint, movie_id bigint"))
    ) == brute_force_components(edges)
