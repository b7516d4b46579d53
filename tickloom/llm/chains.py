"""Find the offsets reachable from the start of a file, using pointer jumping within and then across blocks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.steps import materialize

_POSITION_COLUMNS = ["file", "offset"]


def reachable_offsets(candidates: DataFrame) -> DataFrame:
    """Return ``file, offset`` for the candidates reachable from offset 0 of their file.

    ``candidates`` has columns ``file, block, offset, successor``. A block is a bounded range of offsets, and a
    successor is either a later offset or null. Each block is resolved locally within a task. Pointers between blocks
    are then doubled with self-joins, so a file of n blocks takes log2(n) iterations regardless of its record count.
    """
    edges = candidates.select(
        "file", "block", "offset", F.coalesce("successor", F.lit(-1)).alias("successor")
    )
    exits = materialize(
        edges.groupBy("file", "block").applyInArrow(
            _find_block_exits, "file string, offset long, target long"
        )
    )
    targets = exits.select(
        "file", F.explode(F.array(F.lit(0), "target")).alias("offset")
    ).distinct()
    pointers = exits.join(targets, _POSITION_COLUMNS, "left_semi").withColumn(
        "is_entry", F.col("offset") == 0
    )

    block_counts = edges.groupBy("file").agg(F.count_distinct("block").alias("blocks"))
    max_blocks = block_counts.agg(F.max("blocks")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        pointers = _pointer_jump(materialize(pointers))

    entry_points = pointers.filter("is_entry").select(*_POSITION_COLUMNS, "is_entry")
    flagged_edges = edges.join(entry_points, _POSITION_COLUMNS, "left")
    return flagged_edges.groupBy("file", "block").applyInArrow(
        _find_reachable_in_block, "file string, offset long"
    )


def _pointer_jump(pointers: DataFrame) -> DataFrame:
    """Propagate ``is_entry`` to the targets of known entry points and double the number of blocks each pointer skips."""
    reached = pointers.filter("is_entry").select(
        "file", F.col("target").alias("offset"), F.lit(True).alias("is_marked")
    )
    next_pointers = pointers.select(
        "file", F.col("offset").alias("target"), F.col("target").alias("onward")
    )
    joined = pointers.join(reached, _POSITION_COLUMNS, "left").join(
        next_pointers, ["file", "target"], "left"
    )
    return joined.select(
        *_POSITION_COLUMNS,
        F.col("onward").alias("target"),
        F.nvl("is_marked", "is_entry").alias("is_entry")
    )


def _successor_indices(block: pa.Table) -> np.ndarray:
    """Return the row index of each candidate's successor in a sorted block, or its own index if the successor is absent."""
    offsets = block["offset"].to_numpy()
    successors = block["successor"].to_numpy()
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _find_block_exits(block: pa.Table) -> pa.Table:
    """Return the target offset at which each candidate's chain exits the block."""
    block = block.sort_by("offset")
    pointers = _successor_indices(block)
    for _ in range(len(block).bit_length()):
        pointers = pointers[pointers]
    return block.select(_POSITION_COLUMNS).append_column(
        "target", block["successor"].take(pointers)
    )


def _find_reachable_in_block(block: pa.Table) -> pa.Table:
    """Return the candidates reachable from the block's entry point."""
    block = block.sort_by("offset")
    pointers = _successor_indices(block)
    is_reachable = block["is_entry"].fill_null(False).to_numpy().copy()
    for _ in range(len(block).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return block.select(_POSITION_COLUMNS).filter(is_reachable)
