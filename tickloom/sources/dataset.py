"""Readers for the six input tables, stored in one directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def raw_prices(self) -> DataFrame:
        """Read raw price points, including duplicates and invalid records."""
        return self._read("raw_prices", schemas.RAW_PRICES)

    def raw_coins(self) -> DataFrame:
        """Read raw metadata snapshots, roughly one per coin per run."""
        return self._read("raw_coins", schemas.RAW_COINS)

    def chart_payloads(self) -> DataFrame:
        """Read the provider's price responses that are pending ingestion."""
        return self._read("chart_payloads", schemas.CHART_PAYLOADS)

    def market_payloads(self) -> DataFrame:
        """Read the provider's paginated metadata responses that are pending ingestion."""
        return self._read("market_payloads", schemas.MARKET_PAYLOADS)

    def coin_universe(self) -> DataFrame:
        """Read the manually maintained list of coins to track."""
        return self._read("coin_universe", schemas.COIN_UNIVERSE)

    def coin_watermarks(self) -> DataFrame:
        """Read each coin's ingestion high watermark, in epoch seconds."""
        return self._read("coin_watermarks", schemas.COIN_WATERMARKS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
