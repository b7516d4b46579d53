import random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    NAN,
    at,
    to_epoch_ms,
    price_row,
    raw_coins,
    raw_prices,
    collect_sorted_rows,
    snapshot_row,
)
from tickloom.operators import dimension, staging


def test_invalid_reload_does_not_overwrite_valid_price(spark):
    invalid_reloads = [
        price_row("a", at(), price, loaded=at(2))
        for price in (None, NAN, INF, -INF, 0.0, -1.0)
    ]
    raw_df = raw_prices(
        spark,
        [
            price_row("a", at(), 10.0, loaded=at(1)),
            price_row("b", at(), NAN),
            *invalid_reloads,
        ],
    )
    assert collect_sorted_rows(staging.stage_prices(raw_df)) == [
        ("a", at(), 10.0, None, None, at(1))
    ]


def test_deduplication_keeps_entire_row_from_latest_load(spark):
    raw_df = raw_prices(
        spark,
        [
            price_row("a", at(), 10.0, 5.0, 6.0, at(1)),
            price_row("a", at(), 9.0, loaded=at(1, microseconds=1)),
        ],
    )
    assert collect_sorted_rows(staging.stage_prices(raw_df)) == [
        ("a", at(), 9.0, None, None, at(1, microseconds=1))
    ]


def test_deduplication_breaks_ties_by_largest_values_regardless_of_row_order(spark):
    values = [
        (11.0, 9.0, 9.0),
        (12.0, None, 9.0),
        (12.0, NAN, 9.0),
        (12.0, -1.0, None),
        (12.0, -1.0, 0.0),
    ]
    for seed in range(3):
        random.Random(seed).shuffle(values)
        raw_df = raw_prices(spark, [price_row("a", at(), *row) for row in values])
        assert collect_sorted_rows(
            staging.stage_prices(raw_df), "price_usd", *staging.GAUGE_COLUMNS
        ) == [(12.0, -1.0, 0.0)]


def test_deduplication_matches_coin_id_and_timestamp_exactly(spark):
    keys = [("A", at()), ("a", at()), ("a", at(milliseconds=1)), ("a ", at())]
    raw_df = raw_prices(spark, [price_row(*key, 1.0) for key in keys])
    assert (
        collect_sorted_rows(staging.stage_prices(raw_df), "coin_id", "price_at") == keys
    )


def test_unparseable_load_timestamp_is_null_and_ranks_last(spark):
    raw_df = raw_prices(
        spark,
        [
            ("a", 0, 2.0, None, None, "later"),
            ("a", 0, 1.0, None, None, at().isoformat()),
            ("b", 0, 3.0, None, None, ""),
        ],
    )
    assert collect_sorted_rows(
        staging.stage_prices(raw_df), "price_usd", "loaded_at"
    ) == [(1.0, at()), (3.0, None)]


def test_gauge_columns_are_optional(spark):
    raw_df = raw_prices(spark, [price_row("a", at(), 1.0, 2.0, 3.0)]).drop(
        *staging.GAUGE_COLUMNS
    )
    assert staging.stage_prices(raw_df).columns == [
        "coin_id",
        "price_at",
        "price_usd",
        "loaded_at",
    ]


def test_stage_coins_casts_columns_and_keeps_all_rows(spark):
    edge_case_row = snapshot_row(
        None, at(), symbol=" straßeжi", rank=2**31, circulating=NAN, total=INF, ath=0.0
    )
    staged_df = staging.stage_coins(raw_coins(spark, [edge_case_row, edge_case_row]))
    assert (
        collect_sorted_rows(staged_df)
        == [(None, " STRASSEЖI", "Name", None, None, None, 0.0, None, at())] * 2
    )


def test_parses_only_iso_timestamps_with_timezone(spark, configure):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    expected_by_text = {
        "2025-01-01T00:00:00Z": at(),
        "2025-01-01T00:00:00.120Z": at(milliseconds=120),
        "2025-01-01T02:30:00+02:30": at(),
        "2025-01-01T00:00:00": None,
        "2025-02-30T00:00:00Z": None,
        "2025": None,
        "now": None,
        "": None,
    }
    staged_df = staging.stage_coins(
        raw_coins(
            spark,
            [snapshot_row(text, at(), ath_date=text) for text in expected_by_text],
        )
    )
    assert dict(collect_sorted_rows(staged_df, "coin_id", "ath_at")) == expected_by_text


def test_coin_dimension_keeps_coins_missing_from_latest_snapshot_and_does_not_fill_nulls(
    spark,
):
    rows = [
        snapshot_row("a", at(1)),
        snapshot_row("a", at(2), total=None),
        snapshot_row("gone", at(1)),
        snapshot_row(None, at(1)),
        snapshot_row(None, at(3)),
    ]
    dimension_df = dimension.coin_dimension(staging.stage_coins(raw_coins(spark, rows)))
    assert collect_sorted_rows(
        dimension_df, "coin_id", "total_supply", "snapshot_at"
    ) == [
        (None, 2.0, at(3)),
        ("a", None, at(2)),
        ("gone", 2.0, at(1)),
    ]


def test_coin_history_creates_new_version_when_value_reverts(spark):
    symbols = ["abc", "ABC", None, None, "abc"]
    history_df = dimension.coin_history(
        staging.stage_coins(
            raw_coins(
                spark, [snapshot_row("a", at(n), s) for n, s in enumerate(symbols)]
            )
        )
    )
    assert collect_sorted_rows(
        history_df,
        "version_no",
        "symbol",
        "valid_from",
        "valid_to",
        "is_current",
        "n_snapshots",
    ) == [
        (1, "ABC", at(0), at(2), False, 2),
        (2, None, at(2), at(4), False, 2),
        (3, "ABC", at(4), None, True, 1),
    ]


def test_naive_load_timestamp_is_not_parsed_in_session_timezone(spark):
    timestamps = [
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00Z",
        "2025-01-01T02:00:00+02:00",
    ]
    typed_df = staging.cast_price_columns(
        raw_prices(
            spark, [("a", 0, 1.0, None, None, loaded_at) for loaded_at in timestamps]
        )
    )
    assert collect_sorted_rows(typed_df, "loaded_at") == [(None,), (at(),), (at(),)]


@pytest.mark.parametrize("dropped", [(), staging.GAUGE_COLUMNS])
def test_staging_by_day_matches_default_staging(spark, configure, dropped):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    rng = random.Random(0)
    column_choices = (
        ["a", "A", None],
        [None, -1, *[to_epoch_ms(at(hours=n)) for n in range(50)]],
        [1.0, 2.0, 2.0, NAN, None, -1.0],
        [None, NAN, -5.0, 6.0],
        [None, 7.0, 8.0],
        ["", at(3).isoformat(), at(4).isoformat()],
    )
    raw_df = raw_prices(
        spark, [tuple(map(rng.choice, column_choices)) for _ in range(2_000)]
    ).drop(*dropped)
    assert collect_sorted_rows(
        staging.stage_prices(raw_df, by_day=True).drop("price_date")
    ) == collect_sorted_rows(staging.stage_prices(raw_df))


def test_staging_by_day_deduplicates_hot_key_before_shuffle(spark, shuffled_rows):
    single_row_df = raw_prices(spark, [price_row("a", at(), 1.0)])
    staged_rows = []
    skewed_df = (
        spark.range(200_000, numPartitions=4)
        .crossJoin(single_row_df)
        .withColumn("price_usd", F.col("id") + 1.0)
    )
    assert (
        0
        < shuffled_rows(
            lambda: staged_rows.extend(
                collect_sorted_rows(
                    staging.stage_prices(skewed_df, by_day=True), "price_usd"
                )
            )
        )
        < 50
    )
    assert staged_rows == [(200_000.0,)]
