import json

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    read_parquet_bytes,
    day,
    hourly_price_rows,
    price_row,
    raw_coins,
    raw_prices,
    collect_sorted_rows,
    snapshot_row,
    make_universe_df,
)
from tests.comparison import assert_same_rows
from tickloom.operators import audits
from tickloom.operators.candles import build_candle_fact
from tickloom.operators.checks import CheckSuite
from tickloom.operators.correlations import coin_correlations
from tickloom.operators.metrics import coin_metrics
from tickloom.plans import compaction, refresh
from tickloom.plans.lake import Lake
from tickloom.sources import exports, landing


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def land_raw_data(lake, loaded_at, prices=(), snapshots=()):
    landing.land_prices(
        raw_prices(lake.spark, prices), lake.prices_path, loaded_at.isoformat()
    )
    landing.land_coin_snapshot(
        raw_coins(lake.spark, snapshots), lake.coins_path, loaded_at.isoformat()
    )


def history(num_days):
    """Build hourly price rows for two coins, with complete days and prices that vary by day."""
    return [
        row
        for n in range(num_days)
        for coin, period in (("a", 3), ("b", 5))
        for row in hourly_price_rows(coin, n, 10.0 + n % period)
    ]


def get_non_passing_statuses(report):
    return {
        name: result.status
        for name, result in report.models.items()
        if result.status != "passed"
    }


def test_incremental_refresh_looks_back_three_days_and_full_refresh_rebuilds_all(lake):
    land_raw_data(
        lake,
        at(10),
        [price_row(coin, at(n), 1.0) for n in range(10) for coin in ("a", "idle")],
    )
    refresh.refresh_candles(lake.raw_prices(), lake.candle_fact)
    land_raw_data(
        lake,
        at(11),
        [
            price_row("a", at(5), 2.0),
            price_row("a", at(6), 2.0),
            *[price_row("new", at(n), 2.0) for n in range(10)],
        ],
    )

    for _ in range(2):
        refresh.refresh_candles(lake.raw_prices(), lake.candle_fact)
        changed_keys = collect_sorted_rows(
            lake.candle_fact.read().filter("close_usd = 2"), "coin_id", "price_date"
        )
        assert changed_keys == [("a", day(6)), *[("new", day(n)) for n in range(6, 10)]]
        assert lake.candle_fact.read().count() == 24

    refresh.refresh_candles(lake.raw_prices(), lake.candle_fact, full_refresh=True)
    assert_same_rows(lake.candle_fact.read(), build_candle_fact(lake.raw_prices()))


def test_lookback_drift_matches_rows_missed_by_incremental_refresh(lake):
    loads = [
        [price_row("a", at(9), -1.0)],
        [price_row("a", at(n), 1.0) for n in range(6)],
        [
            price_row("a", at(1), 2.0),
            price_row("a", at(2), 2.0),
            price_row("a", at(0), 1.0),
            price_row("b", at(20), 1.0),
        ],
        [
            price_row("a", at(2, hours=1), 3.0),
            price_row("c", at(16), 1.0),
            price_row("c", at(17), 1.0),
        ],
    ]
    for load_index, rows in enumerate(loads):
        land_raw_data(lake, at(30 + load_index), rows)
        refresh.refresh_candles(lake.raw_prices(), lake.candle_fact)

    drift_df = audits.lookback_drift(lake.raw_prices())
    diff_df = build_candle_fact(lake.raw_prices()).subtract(lake.candle_fact.read())
    assert collect_sorted_rows(
        drift_df, "coin_id", "price_date"
    ) == collect_sorted_rows(diff_df, "coin_id", "price_date")
    assert collect_sorted_rows(drift_df) == [
        ("a", day(1), "stale", 1.0, 1, 2.0, 1),
        ("a", day(2), "stale", 2.0, 1, 3.0, 2),
        ("c", day(16), "missing", None, None, 1.0, 1),
    ]


def test_upserting_late_rows_of_any_age_updates_fact_and_metrics(spark, lake):
    land_raw_data(
        lake, at(50), [*history(40), *hourly_price_rows("c", 3, 1.0, points=19)]
    )
    refresh.refresh_candles(lake.raw_prices(), lake.candle_fact)
    lake.coin_metrics.rebuild(coin_metrics(lake.candle_fact.read()))
    late_rows = [
        price_row("a", at(33, hours=23), 99.0),
        price_row("b", at(1), -1.0),
        price_row("c", at(3, hours=23), 2.0),
        price_row("d", at(0), 1.0),
    ]
    land_raw_data(lake, at(51), late_rows)

    changes_df = refresh.upsert_late_candles(
        lake.raw_prices(), raw_prices(spark, late_rows), lake.candle_fact
    )
    refresh.refresh_coin_metrics(lake.candle_fact.read(), changes_df, lake.coin_metrics)
    assert collect_sorted_rows(changes_df) == [
        ("a", day(33), "replaced"),
        ("c", day(3), "replaced"),
        ("d", day(0), "inserted"),
    ]
    assert_same_rows(lake.candle_fact.read(), build_candle_fact(lake.raw_prices()))
    assert_same_rows(
        lake.coin_metrics.read(), coin_metrics(build_candle_fact(lake.raw_prices()))
    )


def test_dimension_merge_ignores_older_snapshot(spark, lake):
    for rows in (
        [snapshot_row("a", at(5), "new"), snapshot_row(None, at(1))],
        [snapshot_row("a", at(4), "old"), snapshot_row(None, at(2))],
    ):
        refresh.merge_coin_dimension(raw_coins(spark, rows), lake.coin_dimension)
    assert collect_sorted_rows(
        lake.coin_dimension.read(), "coin_id", "symbol", "snapshot_at"
    ) == [
        (None, "SYM", at(2)),
        ("a", "NEW", at(5)),
    ]


def test_correlation_refresh_matches_rebuild_without_rewriting_earlier_dates(
    spark, lake
):
    third_coin_rows = [
        row for n in range(22) for row in hourly_price_rows("c", n, 10.0 + n % 7)
    ]
    land_raw_data(lake, at(30), history(22) + third_coin_rows)
    lake.coin_correlations.rebuild(
        coin_correlations(coin_metrics(build_candle_fact(lake.raw_prices())))
    )
    files_before = read_parquet_bytes(lake.coin_correlations.path)

    land_raw_data(lake, at(31), [price_row("c", at(19, hours=23), 50.0)])
    metrics_df = coin_metrics(build_candle_fact(lake.raw_prices()))
    changed_coins_df = make_universe_df(spark, "c").withColumn(
        "first_touched", F.lit(day(19))
    )
    for _ in range(2):
        refresh.refresh_coin_correlations(
            metrics_df, changed_coins_df, lake.coin_correlations
        )
        assert_same_rows(lake.coin_correlations.read(), coin_correlations(metrics_df))
    written_df = spark.read.parquet(
        *map(str, read_parquet_bytes(lake.coin_correlations.path).keys() - files_before)
    )
    assert set(collect_sorted_rows(written_df, "price_date")) == {
        (day(19),),
        (day(20),),
        (day(21),),
    }


def test_lake_reads_compacted_data_and_new_batches_but_skips_superseded_files(
    spark, tmp_path
):
    archived_rows = [price_row("a", at(hours=hour), 1.5, 1000.0) for hour in range(4)]
    for row, cap_type in zip(archived_rows, ["long", "double"] * 2, strict=True):
        typed_df = raw_prices(spark, [row]).withColumn(
            "market_cap_usd", F.col("market_cap_usd").cast(cap_type)
        )
        typed_df.write.parquet(f"{tmp_path}/archive", "append")
    lake = Lake(spark, f"{tmp_path}/lake", (f"{tmp_path}/archive",), mixed_types=True)
    assert_same_rows(
        lake.raw_prices().drop("price_month"), raw_prices(spark, archived_rows)
    )

    landed_rows = [price_row("a", at(1, hours=hour), 2.0) for hour in range(3)]
    for row in landed_rows[:2]:
        land_raw_data(lake, at(400), [row])
        compaction.compact_lake(lake)
    for superseded_file in (
        *read_parquet_bytes(tmp_path / "archive"),
        *read_parquet_bytes(lake.prices_path),
    ):
        superseded_file.write_text(
            "spoiled for the test, so that reading it would fail"
        )
    land_raw_data(lake, at(400), landed_rows[2:])
    assert_same_rows(
        lake.raw_prices().drop("price_month"),
        raw_prices(spark, archived_rows + landed_rows),
    )
