import random
from itertools import combinations

import pytest

from tests.builders import day, collect_sorted_rows
from tickloom import schemas
from tickloom.operators import comovement
from tickloom.queries import markets, serving
from tickloom.session import create_small_dataframe


@pytest.fixture(scope="module")
def edges():
    """Build a dense subgraph with tied weights, a random path, an isolated pair, and a pair with null correlation."""
    rng = random.Random(5)
    dense_edges = [
        (f"d{a}", f"d{b}", rng.choice([0.7, 0.5, 0.5, 0.1, -0.9, -0.9, None]))
        for a, b in combinations(range(8), 2)
    ]
    path_nodes = rng.sample([f"c{n:02}" for n in range(12)], 12)
    path_edges = [
        (*sorted(pair), rng.uniform(0.7, 1)) for pair in zip(path_nodes, path_nodes[1:])
    ]
    return [*dense_edges, *path_edges, ("p", "q", 0.8), ("x", "y", None)]


def latest(spark, edges):
    return create_small_dataframe(
        spark,
        [(a, b, day(0), corr, 30) for a, b, corr in edges],
        schemas.COIN_CORRELATIONS,
    )


def union_find(edges):
    """Process edges in order and return those that merged two components, along with each coin's final component."""
    components, forest_edges = {}, []
    for a, b, corr in edges:
        left = components.get(a, {a})
        right = components.get(b, {b})
        if left != right:
            components.update(dict.fromkeys(left | right, left | right))
            forest_edges.append((a, b, corr))
    return forest_edges, components


def reference_max_spanning_forest(edges):
    non_null_edges = [edge for edge in edges if edge[2] is not None]
    return sorted(
        union_find(
            sorted(non_null_edges, key=lambda edge: (-round(edge[2], 9), edge[:2]))
        )[0]
    )


@pytest.mark.parametrize("final_edges", [10, 1_000])
def test_spanning_tree_is_independent_of_graph_reduction_threshold(
    spark, edges, final_edges
):
    assert collect_sorted_rows(
        comovement.correlation_spanning_tree(latest(spark, edges), final_edges)
    ) == reference_max_spanning_forest(edges)


@pytest.mark.parametrize("final_edges", [0, 1_000])
def test_clusters_match_connected_components_for_any_path_length(
    spark, edges, final_edges
):
    strong_edges = [edge for edge in edges if (edge[2] or 0) >= 0.7]
    components = {coin: {coin} for edge in edges for coin in edge[:2]} | union_find(
        strong_edges
    )[1]
    expected = [
        (
            coin,
            min(component),
            len(component),
            sum(coin in edge for edge in strong_edges),
        )
        for coin, component in sorted(components.items())
    ]
    assert (
        collect_sorted_rows(
            comovement.correlation_clusters(
                latest(spark, edges), final_edges=final_edges
            )
        )
        == expected
    )


def test_empty_input_produces_no_clusters_or_spanning_tree(spark):
    assert comovement.correlation_clusters(latest(spark, [])).isEmpty()
    assert comovement.correlation_spanning_tree(latest(spark, [])).isEmpty()


def test_spanning_tree_query_matches_reference(spark, data_root):
    latest_edges = collect_sorted_rows(
        serving.latest_correlations(spark, f"{data_root}/sf0.01"),
        "base_coin_id",
        "quote_coin_id",
        "corr_30d",
    )
    assert collect_sorted_rows(
        markets.correlation_spanning_tree(spark, f"{data_root}/sf0.01")
    ) == reference_max_spanning_forest(latest_edges)
