"""Test that operators which split skewed groups match a single window over the whole group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import at, collect_sorted_rows
from tests.comparison import assert_same_rows
from tickloom.operators import ordered, pairs, ranking, ticks
from tickloom.schemas import DOUBLE, INSTANT, LONG, STRING, build_schema
from tickloom.session import create_small_dataframe

POINTS_SCHEMA = build_schema(coin_id=STRING, price_at=INSTANT, price_usd=DOUBLE)


def random_points(seed, **counts_by_coin):
    """Generate price points on whole minutes within ten days, so that time slices range from dense to empty."""
    rng = random.Random(seed)
    return [
        (coin, at(minutes=minute), rng.random())
        for coin, count in counts_by_coin.items()
        for minute in rng.sample(range(14_400), count)
    ]


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 2), (5, 5), (3, 1)])
def test_window_frames_span_slice_boundaries(spark, before, after):
    points_df = create_small_dataframe(
        spark,
        random_points(0, hot=2_000, medium=200, sparse=12, single=1),
        POINTS_SCHEMA,
    )

    def build_columns(window):
        return {"nearby": F.sum("price_usd").over(window.rowsBetween(-before, after))}

    expected_df = points_df.withColumns(
        build_columns(Window.partitionBy("coin_id").orderBy("price_at"))
    )
    assert_same_rows(
        ordered.with_window_columns(points_df, build_columns, before, after),
        expected_df,
    )


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 2), (3, 1)])
def test_filter_on_window_columns_does_not_drop_rows_from_frames(spark, before, after):
    points_df = create_small_dataframe(
        spark,
        random_points(4, hot=2_000, medium=200, sparse=12, single=1),
        POINTS_SCHEMA,
    )
    is_high = F.col("price_usd") > F.col("nearby") * 1.2

    def build_columns(window):
        return {"nearby": F.avg("price_usd").over(window.rowsBetween(-before, after))}

    expected_df = points_df.withColumns(
        build_columns(Window.partitionBy("coin_id").orderBy("price_at"))
    ).filter(is_high)
    assert_same_rows(
        ordered.with_window_columns(points_df, build_columns, before, after, is_high),
        expected_df,
    )


def test_price_jumps_span_slice_boundaries_with_null_coins_and_prices(spark):
    rows = random_points(5, hot=2_000, sparse=60, single=1, nameless=300)
    rows_with_nulls = [
        (
            None if coin == "nameless" else coin,
            timestamp,
            price_usd if price_usd > 0.1 else None,
        )
        for coin, timestamp, price_usd in rows
    ]
    points_df = create_small_dataframe(spark, rows_with_nulls, POINTS_SCHEMA)
    coin_window = Window.partitionBy("coin_id").orderBy("price_at")
    expected_df = (
        points_df.withColumn("previous_at", F.lag("price_at").over(coin_window))
        .withColumn("previous_usd", F.lag("price_usd").over(coin_window))
        .withColumn("ratio", F.col("price_usd") / F.col("previous_usd"))
        .filter(
            "unix_seconds(price_at) - unix_seconds(previous_at) <= 7200 AND (ratio > 1.1 OR ratio < 0.9)"
        )
    )
    assert collect_sorted_rows(ticks.price_jumps(points_df)) == collect_sorted_rows(
        expected_df
    )
    assert ticks.price_jumps(points_df.limit(0)).isEmpty()


def test_price_jumps_for_hot_key_are_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points_df = create_small_dataframe(
        spark,
        [("hot", at(minutes=n), 1.0 + n % 2) for n in range(14_400)],
        POINTS_SCHEMA,
    )
    partition_sizes = [
        size
        for _, size in ticks.price_jumps(points_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 14_399 and max(partition_sizes) < 5_000


def test_asof_join_matches_latest_row_regardless_of_age(spark):
    left_rows = random_points(1, hot=1_500, sparse=20, unmatched=5)
    right_rows = random_points(2, hot=6, sparse=900, unasked=5) + [
        ("hot", left_rows[0][1], None)
    ]
    right_df = create_small_dataframe(
        spark, right_rows, build_schema(coin_id=STRING, known_at=INSTANT, value=DOUBLE)
    )

    def find_latest_match(coin, timestamp):
        return max(
            [row[1:] for row in right_rows if row[0] == coin and row[1] <= timestamp],
            default=(None, None),
        )

    joined_df = ordered.asof_join(
        create_small_dataframe(spark, left_rows, POINTS_SCHEMA),
        right_df,
        ["coin_id"],
        "price_at",
        "known_at",
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, *find_latest_match(*row[:2])) for row in sorted(left_rows)
    ]


def test_row_numbers_continue_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 9 + ["a", "z"]),
            f"coin{n}",
            rng.choice([0, 0, rng.randrange(100)]),
        )
        for n in range(3_000)
    ]
    df = create_small_dataframe(
        spark, rows, build_schema(team=STRING, coin_id=STRING, size=LONG)
    )

    window = Window.partitionBy("team").orderBy(F.desc("size"), "coin_id")
    expected_df = df.withColumns(
        {
            "row_no": F.row_number().over(window).cast("long"),
            "n_rows": F.count("*").over(Window.partitionBy("team")),
            "running_size": F.sum("size").over(window),
            "total_size": F.sum("size").over(Window.partitionBy("team")),
        }
    )
    numbered_df = ranking.with_row_numbers(
        df, ["team"], [F.desc("size"), "coin_id"], ["size"]
    )
    assert len(numbered_df.inputFiles()) == 8
    assert_same_rows(numbered_df.select(expected_df.columns), expected_df)


def test_tiled_pairing_emits_each_pair_once(spark):
    members = [("big", f"coin{n:02}") for n in range(40)] + [
        ("two", "coin00"),
        ("two", "x"),
        ("one", "coin01"),
    ]
    pairs_df = pairs.pair_coins(
        create_small_dataframe(
            spark, members, build_schema(team=STRING, coin_id=STRING)
        ),
        ["team"],
        block_coins=7,
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (team, a, b)
        for team, a in members
        for other_team, b in members
        if team == other_team and a < b
    )
