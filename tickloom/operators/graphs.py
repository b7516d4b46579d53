"""Spanning forests and connected components of coin graphs.

Each task first drops the edges that form a cycle within its partition, which needs no shuffle and
removes most edges of a dense graph. The remainder is contracted with a variant of Boruvka's
algorithm: components merge along their minimum-cost edges, and parallel edges are reduced to the
cheapest one. Each iteration removes about a quarter of the components, regardless of the graph's
diameter. Once the edge count is small enough, a single task computes the rest of the forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.keyed import union_batches
from tickloom.schemas import PAIR_KEY
from tickloom.sources.scratch import materialize

MAX_SINGLE_TASK_EDGES = 100_000


@dataclass(frozen=True)
class SpanningForest:
    edges: DataFrame
    """The input rows that are in the forest, without ``cost``."""

    components: DataFrame
    """Maps ``coin_id`` to ``component``, the root coin of its connected component. Root coins have no row."""


def minimum_spanning_forest(
    pairs_df: DataFrame, max_final_edges: int = MAX_SINGLE_TASK_EDGES
) -> SpanningForest:
    """Compute the minimum spanning forest of ``pairs_df`` by ``cost``. Ties are broken by base id, then quote id."""
    passthrough_cols = [
        name for name in pairs_df.columns if name not in ("cost", *PAIR_KEY)
    ]
    endpoints = [
        F.col("edge.base_coin_id").alias("a"),
        F.col("edge.quote_coin_id").alias("b"),
    ]
    graph_df = pairs_df.select(
        F.struct("cost", *PAIR_KEY, *passthrough_cols).alias("edge")
    ).select(*endpoints, "edge")
    graph_df = materialize(_forest_per_partition(graph_df).select(*endpoints, "edge"))

    merge_history = []
    while graph_df.count() > max_final_edges:
        merge_history.append(
            materialize(_select_merges(graph_df, step=len(merge_history)))
        )
        graph_df = materialize(_contract_graph(graph_df, merge_history[-1]))

    final_merges_df = materialize(_forest_per_partition(graph_df.coalesce(1)))
    edges_df = union_batches(
        *[merges_df.select("edge.*") for merges_df in (final_merges_df, *merge_history)]
    )
    return SpanningForest(
        edges_df.drop("cost"), _resolve_components(final_merges_df, merge_history)
    )


def _select_merges(graph_df: DataFrame, step: int) -> DataFrame:
    """Select one iteration's merges: component ``a`` merges into ``b`` along its minimum-cost ``edge``.

    A hash splits the components into sources and targets. Sources merge only into targets, so merges
    never chain. Unlike a random draw, the hash is deterministic across task retries.
    """

    def is_source(component_col: str) -> Column:
        return F.xxhash64(F.lit(step), component_col) < 0

    symmetric_df = graph_df.unionByName(
        graph_df.select(F.col("b").alias("a"), F.col("a").alias("b"), "edge")
    )
    min_edges_df = (
        symmetric_df.filter(is_source("a"))
        .groupBy("a")
        .agg(F.min(F.struct("edge", "b")).alias("cheapest"))
    )
    return min_edges_df.select("a", "cheapest.b", "cheapest.edge").filter(
        ~is_source("b")
    )


def _contract_graph(graph_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        mapping_df = merges_df.select(
            F.col("a").alias(endpoint), F.col("b").alias("anchor")
        )
        graph_df = (
            graph_df.join(mapping_df, endpoint, "left")
            .withColumn(endpoint, F.coalesce("anchor", endpoint))
            .drop("anchor")
        )
    return (
        graph_df.filter(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.min("edge").alias("edge"))
    )


def _resolve_components(
    final_merges_df: DataFrame, merge_history: list[DataFrame]
) -> DataFrame:
    """Replay the merges in reverse, assigning each source the final component of its target."""
    components_df = final_merges_df.select(
        F.col("a").alias("coin_id"), F.col("b").alias("component")
    )
    for merges_df in reversed(merge_history):
        joined_df = merges_df.join(
            components_df.withColumnRenamed("coin_id", "b"), "b", "left"
        )
        resolved_df = joined_df.select(
            F.col("a").alias("coin_id"), F.coalesce("component", "b").alias("component")
        )
        components_df = components_df.union(materialize(resolved_df))
    return components_df


def _forest_per_partition(graph_df: DataFrame) -> DataFrame:
    sort_cols = [f"edge.{name}" for name in ("cost", *PAIR_KEY)]
    return graph_df.sortWithinPartitions(*sort_cols).mapInArrow(
        _merge_sorted_edges, graph_df.schema
    )


def _merge_sorted_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the merges for edges sorted by cost: node ``a`` was merged via ``edge`` and has final component ``b``."""
    forest, result = [], []
    for batch in batches:
        edges = pa.concat_batches([*forest, batch])
        nodes = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        merges = boruvka_merges(
            *nodes.indices.to_numpy().reshape(2, -1), len(nodes.dictionary)
        )
        forest = [edges.take(np.sort(merges.edges))]
        sources = nodes.dictionary.take(merges.movers)
        roots = nodes.dictionary.take(merges.components[merges.movers])
        result = [
            pa.record_batch(
                {"a": sources, "b": roots, "edge": edges["edge"].take(merges.edges)}
            )
        ]
    yield from result


class ComponentMerges(NamedTuple):
    """Node ``movers[n]`` was merged via edge ``edges[n]``. ``components`` holds each node's final root."""

    movers: np.ndarray
    edges: np.ndarray
    components: np.ndarray


def boruvka_merges(a: np.ndarray, b: np.ndarray, n_nodes: int) -> ComponentMerges:
    """Compute a spanning forest of integer-indexed nodes with vectorized Boruvka, preferring earlier edges."""
    components = np.arange(n_nodes)
    merge_edges = np.full(n_nodes, -1)
    active_edges = np.flatnonzero(a != b)
    while len(active_edges):
        min_edges = np.full(n_nodes, len(a))
        for endpoints in (a, b):
            np.minimum.at(min_edges, components[endpoints[active_edges]], active_edges)
        sources = np.flatnonzero(min_edges < len(a))
        selected_edges = min_edges[sources]
        targets = (
            components[a[selected_edges]] + components[b[selected_edges]] - sources
        )
        # When two components select the same edge, the one with the lower index remains the root.
        should_merge = (min_edges[targets] != selected_edges) | (targets < sources)
        parents = np.arange(n_nodes)
        parents[sources[should_merge]], merge_edges[sources[should_merge]] = (
            targets[should_merge],
            selected_edges[should_merge],
        )
        for _ in range(n_nodes.bit_length()):
            parents = parents[parents]
        components = parents[components]
        active_edges = active_edges[
            components[a[active_edges]] != components[b[active_edges]]
        ]
    merged_nodes = np.flatnonzero(merge_edges >= 0)
    return ComponentMerges(merged_nodes, merge_edges[merged_nodes], components)
