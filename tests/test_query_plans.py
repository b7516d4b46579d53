"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.builders import at, day, price_row, raw_prices
from tickloom.operators.candles import build_candle_fact
from tickloom.queries.catalog import all_queries
from tickloom.sources import landing
from tickloom.streaming.replay import DEFAULT_NUM_DELIVERIES


@pytest.fixture
def plan_of(spark, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


@pytest.fixture
def query_plan(spark, data_root, plan_of):
    return lambda name: plan_of(all_queries()[name](spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_prices", 1),
        ("coin_dimension", 1),
        ("candle_fact", 2),
        ("hourly_grid", 2),
        ("coin_metrics", 3),
        ("latest_kpis", 3),
    ],
)
def test_core_layers_have_expected_shuffle_count_and_no_python_udfs(
    query_plan, name, shuffles
):
    plan = query_plan(name)
    assert (plan.count("Exchange"), plan.count("FileScan")) == (shuffles, 1)
    assert not re.search("Python|Pandas|Arrow", plan)


def test_duplicate_prices_are_partially_aggregated_before_shuffle(query_plan):
    plan = query_plan("stage_prices")
    assert plan.index("Exchange") < plan.index("partial_max")
    assert "GreaterThan(price_usd,0.0)" in plan


def test_price_only_queries_prune_gauge_columns(query_plan):
    assert (
        "ReadSchema: struct<coin_id:string,ts_ms:bigint,price_usd:double,_loaded_at:string>"
        in query_plan("coin_risk_summary")
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_spikes",
        "frozen_prices",
        "rolling_24h_stats",
        "realized_volatility",
        "cross_rates",
        "reconcile_market_caps",
    ],
)
def test_prices_are_partitioned_by_coin_and_time_slice(query_plan, name):
    plan = query_plan(name)
    assert "hashpartitioning(coin_id, _slice" in plan
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["downsample_chart", "reconcile_market_caps"])
def test_coin_timestamp_scan_prunes_columns_and_does_not_shuffle_price_rows(
    query_plan, name
):
    plan = query_plan(name)
    assert plan.count("hashpartitioning(coin_id, price_at") == 1
    assert (
        plan.count("ReadSchema: struct<coin_id:string,ts_ms:bigint,price_usd:double>")
        == 1
    )


def test_downsample_chart_sorts_at_most_once_per_stage(query_plan):
    plan = query_plan("downsample_chart")
    assert "ShuffledHashJoin" in plan
    assert (
        max(
            stage.count("- Sort [") for stage in plan.split("Exchange hashpartitioning")
        )
        == 1
    )


def test_lead_lag_profile_shuffles_once_by_coin(query_plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert re.findall(
        r"hashpartitioning\((.*?), \d+\)", query_plan("lead_lag_profile")
    ) == ["coin_id"]


def test_coin_correlations_do_not_shuffle_daily_pair_rows(query_plan):
    plan = query_plan("coin_correlations")
    assert (
        plan.index("FlatMapGroupsInArrow") < plan.index("Exchange")
        and "Join" not in plan
    )


@pytest.mark.parametrize(
    "name", ["rolling_correlation", "rolling_observations", "min_observations"]
)
def test_pairwise_queries_shuffle_only_packed_series(query_plan, name):
    plan = query_plan(name)
    assert (
        plan.index("Generate")
        < plan.index("FlatMapGroupsInArrow")
        < plan.index("Sort")
        < plan.index("Exchange")
    )
    assert not re.search("Window|Join", plan)


def test_pair_returns_skip_non_overlapping_dates(query_plan):
    plan = query_plan("pair_returns")
    assert plan.index("FlatMapGroupsInArrow") < plan.index(
        "Exchange"
    ) and not re.search("map_zip_with|Join", plan)


@pytest.fixture
def executed_plans(spark, data_root, configure):
    """Return a function that runs a query and lists the physical plan of every action it triggers."""
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.ui.explainMode", "simple")
    configure("spark.sql.adaptive.enabled", "false")

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(60)
        )
        return [executions.apply(n) for n in range(executions.size())]

    def collect_plans(name):
        previous_ids = {
            execution.executionId() for execution in get_recent_executions()
        }
        all_queries()[name](spark, f"{data_root}/sf0.001").collect()
        return [
            execution.physicalPlanDescription()
            for execution in get_recent_executions()
            if execution.executionId() not in previous_ids
        ]

    return collect_plans


@pytest.mark.parametrize(("name", "scans"), [("cross_rates", 2)])
def test_raw_prices_have_expected_scan_count_and_are_not_cached(
    executed_plans, name, scans
):
    plans = "".join(executed_plans(name))
    assert len(re.findall(r"FileScan .*raw_prices\.parquet", plans)) == scans
    assert "InMemoryTableScan" not in plans


def test_jump_alerts_stage_and_sort_prices_once_per_batch(executed_plans):
    plans = [plan for plan in executed_plans("stream_jump_alerts") if "Window" in plan]
    shuffle_keys = [
        re.findall(r"hashpartitioning\(coin_id#\d+, (price_at|_slice)#", plan)
        for plan in plans
    ]
    assert shuffle_keys == [["_slice", "price_at"]] * DEFAULT_NUM_DELIVERIES


def test_lookback_filter_is_pushed_down_to_scan(query_plan):
    plan = query_plan("lookback_slice")
    assert plan.count("FileScan") == 1 and "GreaterThanOrEqual(ts_ms," in plan


def test_top_movers_apply_partial_limit_before_shuffle(query_plan):
    assert re.search("WindowGroupLimit .*Partial", query_plan("top_movers"))


def test_refresh_prunes_partitions_and_row_groups(spark, tmp_path, plan_of):
    landing.land_prices(
        raw_prices(spark, [price_row("a", at(n), 1.0) for n in (0, 40)]),
        str(tmp_path),
        at(41).isoformat(),
    )
    raw_df = landing.scan_raw_prices(spark, str(tmp_path))
    for recent_df in (
        landing.filter_prices_since(raw_df, day(37)),
        landing.prune_prices_to_dates(raw_df, [day(37)]),
    ):
        plan = plan_of(build_candle_fact(recent_df))
        assert re.search(r"PartitionFilters: \[[^]]*price_month >?= 2025-02-01", plan)
        assert "GreaterThanOrEqual(ts_ms,1738886400000)" in plan
