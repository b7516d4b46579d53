"""Find connected components within groups of any size, without materializing all pairs in a group."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.steps import broadcast_if_small, materialize
from tickloom.operators.keyed import skew_join_aggregate
from tickloom.session import get_task_count

# Takes two lists of payloads and returns a boolean matrix where [i, j] is true if left[i] is related to right[j].
PairwisePredicate = Callable[[list[bytes], list[bytes]], np.ndarray]

_BLOCK_BYTES = 4 << 20


def build_spanning_edges(
    members: DataFrame, related: PairwisePredicate, block_size: int
) -> DataFrame:
    """Return ``id, root`` edges with the same connectivity as the set of all related pairs within each group.

    ``members`` must be a materialized DataFrame of ``group, id, payload``. Each group is hash-partitioned into
    blocks of about ``block_size`` members, and one member, the hub, is replicated to every block. Members that
    reach the hub within their block are already connected to each other. Only the rest (flagged ``is_stray``)
    are compared across blocks, so a large group of near-duplicates takes linear work, and other groups
    lose no connectivity.
    """
    num_partitions = get_task_count(members.sparkSession)
    block_fraction = F.greatest(
        F.lit(1 / block_size),
        F.least(F.octet_length("payload") / _BLOCK_BYTES, F.lit(0.5)),
    )
    hashed = members.withColumn("draw", F.xxhash64("group", "id", "payload"))
    group_sizes = hashed.groupBy("group").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks"), F.min("draw").alias("hub")
    )
    large_groups = broadcast_if_small(
        materialize(group_sizes.filter(F.col("blocks") > 1))
    )
    is_hub = F.col("draw").eqNullSafe(F.col("hub"))
    block_ids = F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod("draw", "blocks"))
    )
    assigned = (
        hashed.join(large_groups, "group", "left")
        .withColumn("block", F.explode(block_ids))
        .withColumn("is_hub", is_hub)
    )
    blocks = _collect_members(
        assigned.repartition(num_partitions, "group", "block"),
        ["group", "block"],
        "is_hub",
    )
    schema = "group long, id long, root long, is_stray boolean, payload binary"
    local_edges = materialize(
        blocks.mapInArrow(partial(_link_within_blocks, related), schema)
    )
    if local_edges.filter("is_stray").isEmpty():
        return local_edges.select("id", "root")

    # Members not connected to the hub go in a group's first blocks, each compared with itself and all later blocks.
    split_members = local_edges.filter(F.col("is_stray").isNotNull())
    block_counts = split_members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("is_stray"), block_fraction))).alias("strays"),
        F.ceil(F.sum(F.when(~F.col("is_stray"), block_fraction))).alias("others"),
    )
    member_hash = F.hash("id", "payload")
    n_unlinked_blocks = F.col("strays")
    block = F.col("block")
    reassigned = skew_join_aggregate(
        split_members, block_counts.dropna(), ["group"]
    ).withColumn(
        "block",
        F.when(F.col("is_stray"), F.pmod(member_hash, n_unlinked_blocks)).otherwise(
            n_unlinked_blocks + F.pmod(member_hash, "others")
        ),
    )
    partner_ids = F.sequence(
        F.lit(0),
        F.when(
            block < n_unlinked_blocks, n_unlinked_blocks + F.col("others")
        ).otherwise(n_unlinked_blocks)
        - 1,
    )
    replicated = _collect_members(
        reassigned, ["group", "block", "strays", "others"]
    ).withColumn("partner", F.explode(partner_ids))
    tiled = replicated.withColumn(
        "tile",
        F.struct("group", F.least(block, "partner"), F.greatest(block, "partner")),
    )
    tiles = (
        tiled.repartition(num_partitions, "tile")
        .groupBy("tile")
        .agg(F.collect_list("members").alias("sides"))
    )
    return local_edges.select("id", "root").union(
        tiles.mapInArrow(partial(_link_across_blocks, related), "id long, root long")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, root`` for every non-root node, where the root is the smallest id in the node's component.

    Alternates large-star and small-star steps until only stars remain (Kiveris et al., 2014). The edge count
    never grows, and a node's neighbours are combined only in partial aggregations and splittable joins.
    """
    while True:
        oriented = edges.select(
            F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")
        )
        edges = materialize(oriented.filter(F.col("id") != F.col("root")).distinct())
        min_neighbours = edges.groupBy(F.col("id").alias("root")).agg(
            F.min("root").alias("low")
        )
        endpoints = edges.select(
            F.posexplode(F.array("root", "id")).alias("is_child", "node")
        )
        node_stats = endpoints.groupBy("node").agg(
            F.max("is_child").alias("is_child"), F.count("*").alias("links")
        )
        if not node_stats.filter(
            (F.col("is_child") == 1) & (F.col("links") > 1)
        ).count():
            return edges
        large_star = edges.join(min_neighbours.hint("rebalance"), "root", "left")
        large_star = large_star.select("id", F.nvl("low", "root").alias("root"))
        with_min_root = skew_join_aggregate(
            large_star, large_star.groupBy("id").agg(F.min("root").alias("low")), ["id"]
        )
        child_id = F.when(F.col("root") == F.col("low"), F.col("id")).otherwise(
            F.col("root")
        )
        edges = with_min_root.select(child_id.alias("id"), F.col("low").alias("root"))


def _collect_members(
    members: DataFrame, keys: list[str], *extra_columns: str
) -> DataFrame:
    return members.groupBy(keys).agg(
        F.sort_array(F.collect_list(F.struct("id", "payload", *extra_columns))).alias(
            "members"
        )
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component. The matrix must be symmetric with a true diagonal."""
    if adjacency[0].all():
        return np.zeros(len(adjacency), np.int64)
    labels = np.arange(len(adjacency))
    for node in np.flatnonzero(adjacency.sum(axis=1) > 1):
        frontier = [node] if labels[node] == node else []
        while len(frontier):
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (labels != node)
            )
            labels[frontier] = node
    return labels


def _link_within_blocks(
    related: PairwisePredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each member's root within its block.

    Members of multi-block groups keep their payload and are flagged ``is_stray`` if not connected to the hub.
    """
    for batch in batches:
        members, offsets = arrays.flatten_lists(batch["members"])
        ids, payloads, is_hub = members.flatten()
        roots = np.empty(len(ids), np.int64)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            block = payloads[start:end].to_pylist()
            roots[start:end] = start + _label_components(related(block, block))
        row_indices = arrays.offsets_to_row_indices(offsets)
        is_split = batch["block"].is_valid().take(row_indices)
        is_unlinked = pc.if_else(
            is_split,
            ~np.isin(roots, roots[is_hub.to_numpy(zero_copy_only=False)]),
            None,
        )
        columns = [
            batch["group"].take(row_indices),
            ids,
            ids.take(roots),
            is_unlinked,
            pc.if_else(is_split, payloads, None),
        ]
        yield pa.record_batch(columns, ["group", "id", "root", "is_stray", "payload"])


def _link_across_blocks(
    related: PairwisePredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of each tile, which is a pair of blocks or a block paired with itself."""
    for batch in batches:
        for tile in batch["sides"]:
            left = tile.values[0].values
            right = tile.values[-1].values
            matches = related(
                left.field("payload").to_pylist(), right.field("payload").to_pylist()
            )
            adjacency = np.block(
                [
                    [np.eye(len(left), dtype=bool), matches],
                    [matches.T, np.eye(len(right), dtype=bool)],
                ]
            )
            ids = np.concatenate(
                [left.field("id").to_numpy(), right.field("id").to_numpy()]
            )
            labels = _label_components(adjacency)
            min_ids = ids.copy()
            np.minimum.at(min_ids, labels, ids)
            yield pa.record_batch({"id": ids, "root": min_ids[labels]}).filter(
                ids != min_ids[labels]
            )
