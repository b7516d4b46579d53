from itertools import combinations

from tests.builders import (
    at,
    make_closes_df,
    day,
    price_row,
    raw_prices,
    collect_sorted_rows,
)
from tickloom import schemas
from tickloom.operators import serving, staging
from tickloom.session import create_small_dataframe


def test_correlation_matrix_has_null_diagonal_and_excludes_stale_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(serving, "_CELLS_PER_STRIP", 2)
    rows = [
        ("a", "b", day(9), 0.5, 30),
        ("b", "c", day(9), None, 30),
        ("a", "d", day(8), 0.9, 30),
    ]
    mirrored_df = serving.mirror_pairs(
        serving.latest_correlations(
            create_small_dataframe(spark, rows, schemas.COIN_CORRELATIONS)
        )
    )
    assert collect_sorted_rows(serving.correlation_matrix(mirrored_df)) == [
        (a, b, row, column, 0.5 if {a, b} == {"a", "b"} else None)
        for row, a in enumerate("abc", start=1)
        for column, b in enumerate("abc", start=1)
    ]
    assert collect_sorted_rows(serving.correlation_grid(mirrored_df, ["a", "b"])) == [
        ("a", None, 0.5),
        ("b", 0.5, None),
    ]


def test_correlation_matrix_shuffles_blocks_instead_of_individual_cells(
    spark, configure, shuffled_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    coins = [f"coin{n:02}" for n in range(100)]
    cells = []
    correlations = {
        pair: n / 5_000 for n, pair in enumerate(combinations(coins, 2)) if n % 7
    }
    pairs_df = create_small_dataframe(
        spark,
        [(*pair, day(9), corr, 30) for pair, corr in correlations.items()],
        schemas.COIN_CORRELATIONS,
    )
    mirrored_df = serving.mirror_pairs(pairs_df.coalesce(2))
    assert (
        0
        < shuffled_rows(
            lambda: cells.extend(
                collect_sorted_rows(serving.correlation_matrix(mirrored_df))
            )
        )
        < 2_000
    )
    assert cells == [
        (a, b, row, column, correlations.get((min(a, b), max(a, b))))
        for row, a in enumerate(coins, start=1)
        for column, b in enumerate(coins, start=1)
    ]


def test_correlation_matrix_keeps_duplicate_pairs_and_has_null_cells_for_null_coin_id(
    spark,
):
    rows = [
        ("a", "b", day(9), 0.5, 30),
        ("a", "b", day(9), 0.25, 30),
        (None, "a", day(9), 0.9, 30),
    ]
    matrix_df = serving.correlation_matrix(
        serving.mirror_pairs(
            create_small_dataframe(spark, rows, schemas.COIN_CORRELATIONS)
        )
    )
    assert collect_sorted_rows(matrix_df, "a", "b", "corr_30d") == [
        (a, b, corr)
        for a in (None, "a", "b")
        for b in (None, "a", "b")
        for corr in ((0.25, 0.5) if {a, b} == {"a", "b"} else (None,))
    ]


def test_default_coin_uses_preferred_coin_or_falls_back_to_first(spark):
    fact_df = make_closes_df(spark, {"b": [1.0, 1.0], "a": [1.0], "Z": [1.0]})
    assert collect_sorted_rows(serving.tracked_coins(fact_df, "b")) == [
        ("Z", 1, False),
        ("a", 2, False),
        ("b", 3, True),
    ]
    assert collect_sorted_rows(serving.tracked_coins(fact_df, "B")) == [
        ("Z", 1, True),
        ("a", 2, False),
        ("b", 3, False),
    ]
    assert (serving.default_coin(fact_df, "b"), serving.default_coin(fact_df, "B")) == (
        "b",
        "Z",
    )
    assert serving.default_coin(fact_df.limit(0), "b") is None


def test_coverage_summary_returns_one_row_for_empty_fact_table(spark):
    assert collect_sorted_rows(serving.coverage_summary(make_closes_df(spark, {}))) == [
        (None, 0, 0)
    ]


def test_downsampling_keeps_endpoints_and_earliest_extremes(spark):
    values = [5.0, 9.0, 9.0, 1.0, 1.0, 4.0, 6.0]
    prices_df = staging.stage_prices(
        raw_prices(
            spark, [price_row("a", at(n), price) for n, price in enumerate(values)]
        )
    )
    assert collect_sorted_rows(
        serving.downsample_chart(prices_df, columns=1), "price_at"
    ) == [(at(n),) for n in (0, 1, 3, 6)]
