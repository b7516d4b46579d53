from pyspark.sql import functions as F
from pytest import approx

from tests.builders import make_closes_df, day, raw_coins, collect_sorted_rows
from tickloom.operators import market
from tickloom.operators.dimension import coin_dimension
from tickloom.operators.metrics import coin_metrics
from tickloom.operators.staging import stage_coins


def make_metrics_df(spark, series):
    """Build metrics for coins with a circulating supply of one, so that market cap equals the close price."""
    return coin_metrics(
        make_closes_df(spark, series).withColumn("market_cap_usd", F.col("close_usd"))
    )


def test_index_weights_by_previous_day_market_cap_and_skips_coins_without_it(spark):
    metrics_df = make_metrics_df(
        spark,
        {
            "large": [30.0, 33.0, 66.0],
            "small": [10.0, 5.0],
            "gapped": [50.0, None, 1.0],
        },
    )
    expected = [(day(1), 2, -0.05, 0.75, 95), (day(2), 1, 1, 1, 190)]
    assert collect_sorted_rows(market.market_index(metrics_df)) == [
        approx(row) for row in expected
    ]


def test_beta_is_zero_for_constant_price_and_null_for_constant_market_return(spark):
    def compute_betas(series):
        metrics_df = make_metrics_df(spark, series)
        return collect_sorted_rows(
            market.rolling_beta(metrics_df, market.market_index(metrics_df)),
            "coin_id",
            "beta",
            "corr_market",
        )

    assert compute_betas(
        {"flat": [3.0] * 16, "moving": [1.0 + n % 3 for n in range(16)]}
    )[0] == ("flat", 0.0, None)
    assert compute_betas({"growing": [3.0**n for n in range(16)]}) == [
        ("growing", None, None)
    ]


def test_median_return_ignores_first_days_and_averages_middle_two_values(spark):
    series = {
        "a": [1.0, 0.5],
        "b": [1.0, 1.0],
        "c": [1.0, 2.0],
        "d": [1.0, 9.0],
        "new": [None, 1.0],
    }
    breadth_df = market.market_breadth(make_metrics_df(spark, series)).drop(
        "dispersion"
    )
    assert collect_sorted_rows(breadth_df) == [
        (day(0), 4, 0, 0, 4, None),
        (day(1), 5, 2, 1, 4, 0.5),
    ]


def test_top_movers_break_ties_by_coin_id_and_keep_coins_missing_from_dimension(spark):
    metrics_df = make_metrics_df(
        spark,
        {"b": [1.0, 2.0], "a": [1.0, 2.0], "still": [1.0, 1.0], "down": [1.0, 0.5]},
    )
    movers_df = market.top_movers(
        metrics_df, coin_dimension(stage_coins(raw_coins(spark, []))), places=1
    )
    assert collect_sorted_rows(movers_df, "side", "coin_id", "symbol") == [
        ("gainer", "a", None),
        ("loser", "down", None),
    ]
