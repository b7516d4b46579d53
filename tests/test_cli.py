from tests.comparison import assert_same_rows
from tickloom.cli import main
from tickloom.operators.candles import build_candle_fact
from tickloom.plans.lake import Lake
from tickloom.sources.dataset import Dataset
from tickloom.streaming.recomputed import LiveCandles
from tickloom.streaming.routing import PayloadLandingJob


def test_exit_code_is_zero_only_if_export_succeeds(
    spark, odd_market_dir, tmp_path, capsys
):
    lake_args = ["--lake", f"{tmp_path}/lake"]
    assert main(["run", *lake_args, "--data", odd_market_dir]) == 0
    assert "coin_dimension: exported (2 rows)" in capsys.readouterr().out
    assert main(["serve", "coverage", "--exports", f"{tmp_path}/lake/exports"]) == 0
    assert "data_through" in capsys.readouterr().out
    assert main(["obsolete", *lake_args]) == 0
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/lake/exports/_attempts/write=0"
    ]

    assert (
        main(
            [
                "build",
                *lake_args,
                "--coin-archive",
                f"{odd_market_dir}/raw_coins.parquet",
            ]
        )
        == 1
    )
    assert "coin_dimension: skipped (behind stage_coins)" in capsys.readouterr().out


def test_lists_queries_and_writes_query_output(spark, odd_market_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "coverage_summary: How recent the data is" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "coverage_summary",
                "--data",
                odd_market_dir,
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_stream_processes_archived_and_streamed_prices_at_requested_grain(
    spark, odd_market_dir, tmp_path
):
    dataset = Dataset(spark, odd_market_dir)
    lake = Lake(spark, str(tmp_path), (dataset.path("raw_prices"),))
    command = [
        "stream",
        "candles",
        "--lake",
        lake.root,
        "--price-archive",
        *lake.price_archive,
        "--grain",
        "day",
    ]
    assert main(command) == 0
    PayloadLandingJob(spark, lake.root).apply(dataset.chart_payloads(), 0)
    assert main(command) == 0
    assert_same_rows(
        LiveCandles(spark, lake.live_path("candles")).read(),
        build_candle_fact(lake.raw_prices()),
    )
    assert any(
        not partition_dir.name.endswith("-01")
        for partition_dir in tmp_path.glob("live/candles/table/*/period=*")
    )
