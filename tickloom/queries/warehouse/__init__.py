"""Queries that build, refresh and publish stored marts. Each one uses a new lake in a scratch directory.

The incremental queries start from the warehouse as of one week before the latest load, and then
apply that week's loads.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.time import epoch_ms_to_date, utc_date
from tickloom.operators import candles, keyed, serving, staging
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.correlations import PAIR_KEY, coin_correlations, mark_refreshed
from tickloom.operators.metrics import coin_metrics
from tickloom.plans import compaction, refresh
from tickloom.plans.lake import MARTS, Lake
from tickloom.plans.layers import Layers
from tickloom.queries.lakes import split_earlier_and_recent, create_lake_from_raw
from tickloom.schemas import LONG, STRING, build_schema
from tickloom.session import run_in_parallel, create_small_dataframe
from tickloom.sources import exports
from tickloom.sources.dataset import Dataset
from tickloom.sources.landing import build_price_writer
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import Table

_BUILD_REPORT_SCHEMA = build_schema(
    model=STRING, status=STRING, n_rows=LONG, n_coins=LONG, n_violations=LONG
)
_REBUILD_REPORT_SCHEMA = build_schema(
    mart=STRING,
    blocked_by=STRING,
    n_blocking_violations=LONG,
    n_rows_before=LONG,
    n_rows_after=LONG,
)


def _coin_overview(lake: Lake) -> DataFrame:
    """Summarize the watermark and mart contents for each coin in the candle fact."""
    candles_by_coin = lake.candle_fact.read().groupBy("coin_id")
    metrics_by_coin = lake.coin_metrics.read().groupBy("coin_id")
    pairs_by_coin = (
        lake.coin_correlations.read()
        .select(F.explode(F.array(*PAIR_KEY)).alias("coin_id"))
        .groupBy("coin_id")
    )
    overview = candles_by_coin.agg(
        F.count("*").alias("n_candles"),
        F.max("price_date").alias("last_date"),
        F.max_by("close_usd", "price_date").alias("last_close_usd"),
    )
    for df in (
        lake.coin_dimension.read().select("coin_id", "symbol"),
        lake.watermarks.read(),
        metrics_by_coin.agg(
            F.count("*").alias("n_metric_days"),
            F.max_by("volatility_30d_ann", "price_date").alias("volatility_30d_ann"),
        ),
        pairs_by_coin.agg(F.count("*").alias("n_correlations")),
    ):
        overview = overview.join(df, "coin_id", "left")
    leading_cols = ("coin_id", "symbol", "watermark_s")
    return overview.fillna(0, ["n_metric_days", "n_correlations"]).select(
        *leading_cols, *overview.drop(*leading_cols).columns
    )


def refresh_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after one refresh with the three-day lookback. Older corrections are not applied."""
    lake = create_lake_from_raw(spark, data_dir)
    earlier, _ = split_earlier_and_recent(lake.raw_prices())
    refresh.refresh_candles(earlier, lake.candle_fact)
    refresh.refresh_candles(lake.raw_prices(), lake.candle_fact)
    return lake.candle_fact.read()


def _filter_to_lookback_window(raw: DataFrame, earlier: DataFrame) -> DataFrame:
    """Build the candles from ``raw`` that fall in the lookback window of a fact table built from ``earlier``.

    The latest stored candle has the date of the latest valid price, so the cutoff can be found without staging.
    """
    latest_date = (
        staging.filter_valid_prices(earlier)
        .agg(epoch_ms_to_date(F.max("ts_ms")))
        .first()[0]
    )
    return refresh.candles_since(raw, candles.lookback_cutoff(latest_date))


def lookback_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles that an incremental refresh writes."""
    raw = Dataset(spark, data_dir).raw_prices()
    return _filter_to_lookback_window(raw, split_earlier_and_recent(raw)[0])


def get_unreplaced_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored candles that an incremental refresh does not replace."""
    raw = Dataset(spark, data_dir).raw_prices()
    earlier, _ = split_earlier_and_recent(raw)
    return keyed.null_safe_anti_join(
        candles.build_candle_fact(earlier),
        _filter_to_lookback_window(raw, earlier),
        CANDLE_KEY,
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the fact table with a full recomputation by upserting only new or changed candles."""
    lake = create_lake_from_raw(spark, data_dir)
    refresh.refresh_candles(
        split_earlier_and_recent(lake.raw_prices())[0], lake.candle_fact
    )
    lake.candle_fact.upsert(
        candles.build_candle_fact(lake.raw_prices()).subtract(lake.candle_fact.read())
    )
    return lake.candle_fact.read()


def upsert_late_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every candle affected by the recent loads and return the fact table with an ``action`` per row."""
    lake = create_lake_from_raw(spark, data_dir)
    earlier, recent = split_earlier_and_recent(lake.raw_prices())
    refresh.refresh_candles(earlier, lake.candle_fact)
    changes = refresh.upsert_late_candles(lake.raw_prices(), recent, lake.candle_fact)
    return (
        lake.candle_fact.read()
        .join(changes, list(CANDLE_KEY), "left")
        .fillna("kept", ["action"])
    )


def refresh_coin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the metrics that the recent loads may have changed and return the table with a ``refreshed`` flag."""
    lake = create_lake_from_raw(spark, data_dir)
    earlier, recent = split_earlier_and_recent(lake.raw_prices())
    refresh.refresh_candles(earlier, lake.candle_fact)
    lake.coin_metrics.rebuild(coin_metrics(lake.candle_fact.read()))

    changes = refresh.upsert_late_candles(lake.raw_prices(), recent, lake.candle_fact)
    start_dates = refresh.refresh_coin_metrics(
        lake.candle_fact.read(), changes, lake.coin_metrics
    )
    is_refreshed = (F.col("price_date") >= F.col("first_touched")).eqNullSafe(True)
    return (
        lake.coin_metrics.read()
        .join(start_dates, "coin_id", "left")
        .withColumn("refreshed", is_refreshed)
        .drop("first_touched")
    )


def refresh_coin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each pair's rows from its earliest affected date onward and return the table with a ``refreshed`` flag."""
    lake = create_lake_from_raw(spark, data_dir)
    earlier, recent = split_earlier_and_recent(lake.raw_prices())
    refresh.refresh_candles(earlier, lake.candle_fact)
    lake.coin_correlations.rebuild(
        coin_correlations(coin_metrics(lake.candle_fact.read()))
    )

    changes = refresh.upsert_late_candles(lake.raw_prices(), recent, lake.candle_fact)
    start_dates = changes.groupBy("coin_id").agg(
        F.min("price_date").alias("first_touched")
    )
    metrics = coin_metrics(lake.candle_fact.read())
    affected_coins = refresh.refresh_coin_correlations(
        metrics, start_dates, lake.coin_correlations
    )
    return mark_refreshed(lake.coin_correlations.read(), affected_coins)


def rebuild_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics mart in full and read it back."""
    table = create_lake_from_raw(spark, data_dir).coin_metrics
    table.rebuild(Layers(spark, data_dir).metrics())
    return table.read()


def compact_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw prices into date partitions, dropping exact duplicates, and return a per-date report."""
    raw = Dataset(spark, data_dir).raw_prices()
    compacted = compaction.compact_raw_prices(
        raw, f"{create_scratch_dir(spark, 'compacted')}/prices"
    )
    return compaction.compaction_report(raw, compacted)


def read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the candle fact and read it back as a downstream consumer would."""
    export_dir = create_scratch_dir(spark, "exports")
    exports.export_marts(
        spark, {"candle_fact": Layers(spark, data_dir).fact()}, export_dir
    )
    return exports.read_mart(spark, export_dir, "candle_fact")
