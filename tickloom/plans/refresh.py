"""Incremental refresh of the stored marts."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.time import epoch_ms_to_date
from tickloom.operators.candles import (
    CANDLE_KEY,
    LOOKBACK_DAYS,
    build_candle_fact,
    lookback_cutoff,
)
from tickloom.operators.correlations import (
    changed_correlations,
    mark_refreshed,
    affected_dates,
)
from tickloom.operators.dimension import merge_snapshots
from tickloom.operators.keyed import distinct_dates
from tickloom.operators.metrics import coin_metrics, non_null_returns
from tickloom.operators.staging import stage_coins, filter_valid_prices
from tickloom.sources.landing import prune_prices_to_dates, filter_prices_since
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import DatedTable, VersionedTable

log = logging.getLogger(__name__)


def candles_since(raw: DataFrame, first: date | None) -> DataFrame:
    """Build the candle fact from date ``first`` onward, or for all dates if it is None.

    The date filter is pushed down to the scan, so older rows are never read.
    """
    return build_candle_fact(raw if first is None else filter_prices_since(raw, first))


def upsert_candles(
    build_candles: Callable[[date | None], DataFrame],
    fact: DatedTable,
    lookback_days: int,
    full_refresh: bool,
) -> None:
    """Upsert the candles in the lookback window, or rebuild the fact table if it is empty or ``full_refresh`` is set.

    ``build_candles`` receives the cutoff date, or None for a rebuild. Corrections before the cutoff, and the
    earlier history of a new coin, need a full refresh or :func:`upsert_late_candles`.
    """
    cutoff = (
        None if full_refresh else lookback_cutoff(fact.newest_date(), lookback_days)
    )
    log.info("storing candles from %s on", cutoff or "the first date")
    write = fact.rebuild if cutoff is None else fact.upsert
    write(build_candles(cutoff))


def refresh_candles(
    raw: DataFrame,
    fact: DatedTable,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> None:
    """Rebuild the fact table if it is empty or ``full_refresh`` is set; otherwise upsert the lookback window."""
    upsert_candles(partial(candles_since, raw), fact, lookback_days, full_refresh)


def upsert_late_candles(
    raw: DataFrame, new_rows: DataFrame, fact: DatedTable
) -> DataFrame:
    """Recompute from ``raw`` and upsert every candle affected by ``new_rows``, regardless of the lookback window.

    Returns the affected candle keys with an ``action`` column of ``inserted`` or ``replaced``.
    """
    price_date = epoch_ms_to_date("ts_ms").alias("price_date")
    affected_keys = materialize(
        filter_valid_prices(new_rows).select("coin_id", price_date).distinct()
    )
    dates = distinct_dates(affected_keys, "price_date")
    existing_keys = fact.read_days(dates).select(
        *CANDLE_KEY, F.lit("replaced").alias("action")
    )
    changes = materialize(
        affected_keys.join(existing_keys, list(CANDLE_KEY), "left").fillna(
            "inserted", ["action"]
        )
    )
    if dates:
        prices = (
            prune_prices_to_dates(raw, dates)
            .select("*", price_date)
            .join(affected_keys, list(CANDLE_KEY), "left_semi")
        )
        fact.replace_days(
            affected_keys.withColumnRenamed("price_date", "day"),
            dates,
            build_candle_fact(prices),
        )
    return changes


def refresh_coin_metrics(
    fact: DataFrame, affected_keys: DataFrame, metrics: DatedTable
) -> DataFrame:
    """Upsert each coin's metrics from its earliest affected date onward, and return that date as ``first_touched``.

    The window functions run over the full candle history of the affected coins, so moving averages and
    the running peak still include earlier dates. No price points are read.
    """
    start_dates = affected_keys.groupBy("coin_id").agg(
        F.min("price_date").alias("first_touched")
    )
    recomputed = coin_metrics(fact.join(start_dates, "coin_id", "left_semi")).join(
        start_dates, "coin_id"
    )
    metrics.upsert(recomputed.filter(F.col("price_date") >= F.col("first_touched")))
    return start_dates


def refresh_coin_correlations(
    metrics: DataFrame, start_dates: DataFrame, correlations: DatedTable
) -> DataFrame:
    """Upsert each pair's correlations from the earlier of its two coins' ``first_touched`` dates onward.

    ``metrics`` must cover all coins. Older partitions are not rewritten. Stale rows are identified by their
    coins and date, so no join against the new rows is needed. Returns ``first_touched`` for each coin
    whose pairs may have changed.
    """
    returns = materialize(non_null_returns(metrics))
    affected_days = materialize(affected_dates(returns, start_dates))
    affected_coins = affected_days.select("coin_id", "first_touched").distinct()
    if dates := distinct_dates(affected_days, "price_date"):
        unchanged = (
            mark_refreshed(correlations.read_days(dates), affected_coins)
            .filter(~F.col("refreshed"))
            .drop("refreshed")
        )
        correlations.write_days(
            dates, unchanged.unionByName(changed_correlations(returns, affected_coins))
        )
    return affected_coins


def merge_coin_dimension(raw_coins: DataFrame, dimension: VersionedTable) -> None:
    """Merge new snapshot rows into the stored dimension. An older snapshot never replaces a newer one."""
    dimension.rebuild(merge_snapshots(dimension.read(), stage_coins(raw_coins)))
