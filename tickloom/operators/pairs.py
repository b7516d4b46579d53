"""Blocked self-joins that generate all pairs in a group without shuffling the group to one partition.

Rows are hashed into blocks of bounded size, and each pair of blocks forms an independent tile.
A large group is split into many tiles of equal cost instead of causing a straggler task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.keyed import skew_join_aggregate

COINS_PER_BLOCK = 128
TILE_KEY = ("_base_block", "_quote_block")


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("coin_id"), num_blocks).cast("int")


def _explode_block_ids(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks.cast("int") - 1))


def replicate_across_tiles(
    coins: DataFrame, num_blocks: int, num_partitions: int
) -> DataFrame:
    """Assign each coin a ``block`` and replicate it to every ``tile`` ``(low_block, high_block)`` with that block.

    The input is much smaller than the replicated output, so it is also repartitioned before the explode. Tiles
    are numbered and assigned round-robin, since hash partitioning would give some tasks several times their share.
    """
    high_block = F.col("high_block").cast("long")
    return (
        coins.repartition(min(num_partitions, num_blocks), "coin_id")
        .withColumn("block", _block(F.lit(num_blocks)))
        .withColumn("_other", _explode_block_ids(F.lit(num_blocks)))
        .withColumns(
            {
                "low_block": F.least("block", "_other"),
                "high_block": F.greatest("block", "_other"),
            }
        )
        .withColumn(
            "tile",
            (F.shiftright(high_block * (high_block + 1), 1) + F.col("low_block")).cast(
                "int"
            ),
        )
        .drop("_other")
        .repartitionById(num_partitions, "tile")
    )


def pair_coins(
    df: DataFrame, keys: Sequence[str], block_coins: int = COINS_PER_BLOCK
) -> DataFrame:
    """Return each unordered pair of coins within a group, with non-key columns prefixed ``base_`` and ``quote_``.

    The base coin has the smaller ID. ``df`` is scanned several times, so it should be materialized.
    """
    group_sizes = df.groupBy(*keys).count().filter(F.col("count") > 1)
    # Repartition before replicating so that no single task explodes an entire group.
    members = skew_join_aggregate(df, group_sizes, keys).repartition(*keys, "coin_id")
    value_cols = [name for name in df.columns if name not in keys]
    return _join_sides(
        *_build_join_sides(
            members, keys, value_cols, F.ceil(F.col("count") / block_coins)
        ),
        keys,
    ).drop(*TILE_KEY)


def _build_join_sides(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], num_blocks: Column
) -> list[DataFrame]:
    return [
        df.select(
            *keys,
            _block(num_blocks).alias(f"_{side}_block"),
            _explode_block_ids(num_blocks).alias(f"_{other_side}_block"),
            *[F.col(column).alias(f"{side}_{column}") for column in value_cols],
        )
        for side, other_side in (("base", "quote"), ("quote", "base"))
    ]


def _join_sides(base: DataFrame, quote: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Spark estimates each side from its size before the explode, so hint a sort-merge join to prevent a broadcast.
    return base.join(quote.hint("merge"), [*keys, *TILE_KEY]).filter(
        F.col("base_coin_id") < F.col("quote_coin_id")
    )
