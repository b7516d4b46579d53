"""Warehouse layers as lazy views over a directory of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.operators import candles, correlations, dimension, metrics, staging
from tickloom.operators.correlations import CurrentPairs, Tiles
from tickloom.sources.dataset import Dataset


@dataclass(frozen=True)
class Layers(Dataset):
    """Lazy DataFrames for each layer. With ``gauges=False``, volume and market cap columns are pruned and never read.

    With ``by_day``, staged prices are partitioned by coin and day. This saves a candle shuffle but needs Python workers.
    """

    gauges: bool = True
    by_day: bool = False

    def raw_prices(self) -> DataFrame:
        raw = super().raw_prices()
        return raw if self.gauges else raw.drop(*staging.GAUGE_COLUMNS)

    def loads(self) -> DataFrame:
        """Return valid, typed price rows before deduplication across loads."""
        return staging.clean_prices(self.raw_prices())

    def prices(self) -> DataFrame:
        return staging.stage_prices(self.raw_prices(), self.by_day)

    def snapshots(self) -> DataFrame:
        return staging.stage_coins(self.raw_coins())

    def dimension(self) -> DataFrame:
        return dimension.coin_dimension(self.snapshots())

    def candles(self) -> DataFrame:
        return candles.daily_candles(self.prices())

    def fact(self) -> DataFrame:
        return candles.candle_fact(self.candles())

    def complete_days(self) -> DataFrame:
        return metrics.complete_days(self.fact())

    def metrics(self) -> DataFrame:
        return metrics.coin_metrics(self.fact())

    def correlations(self) -> DataFrame:
        return correlations.coin_correlations(self.metrics())

    def current_correlations(self) -> DataFrame:
        return correlations.current_correlations(self.metrics())

    def current_pairs(self) -> CurrentPairs:
        return CurrentPairs.of(Tiles.of(self.metrics()))
