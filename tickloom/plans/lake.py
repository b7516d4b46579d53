"""Storage layout of the data lake."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources import exports, filesystem
from tickloom.sources.commits import CommitLog
from tickloom.sources.landing import scan_raw_coins, scan_raw_prices
from tickloom.sources.tables import (
    DatedTable,
    Grain,
    Table,
    VersionedTable,
    read_if_present,
)

MARTS = ("coin_dimension", "candle_fact", "coin_metrics", "coin_correlations")


@dataclass(frozen=True)
class Lake:
    """The paths and tables under one root. Instances are stateless, so any two with the same root see the same data.

    The archives are paths to external raw files. They are treated as landed data, read in place and
    never modified; set ``mixed_types`` if column types differ between their files. ``grain`` is the
    partition granularity of the date-partitioned marts when they are first built.
    """

    spark: SparkSession
    root: str
    price_archive: tuple[str, ...] = ()
    coin_archive: tuple[str, ...] = ()
    mixed_types: bool = False
    grain: Grain = "month"

    def __post_init__(self) -> None:
        for path in (*self.price_archive, *self.coin_archive):
            if not filesystem.exists(self.spark, path):
                raise FileNotFoundError(path)

    @property
    def prices_path(self) -> str:
        return f"{self.root}/raw/prices"

    @property
    def streamed_prices_path(self) -> str:
        return f"{self.root}/raw/streamed_prices"

    @property
    def coins_path(self) -> str:
        return f"{self.root}/raw/coins"

    @property
    def exports_path(self) -> str:
        return f"{self.root}/exports"

    @property
    def compactions(self) -> CommitLog:
        """The commit log of price compactions. Each commit lists the ``archives`` and ``files`` it covers."""
        return CommitLog(self.spark, f"{self.root}/compacted/prices")

    def live_path(self, name: str) -> str:
        """Return the root directory of a streaming job that reads from this lake."""
        return f"{self.root}/live/{name}"

    def quarantine_path(self, kind: Literal["chart", "market"]) -> str:
        return f"{self.root}/quarantine/{kind}"

    def quarantined(self, kind: Literal["chart", "market"]) -> DataFrame:
        """Read the unparseable responses, deduplicated across batch runs and streams."""
        schema = schemas.CHART_PAYLOADS if kind == "chart" else schemas.MARKET_PAYLOADS
        return (
            read_if_present(self.spark, schema, self.quarantine_path(kind))
            .select(schema.names)
            .distinct()
        )

    def raw_prices(self) -> DataFrame:
        """Read all landed prices: the latest compacted copy, if any, plus the files it does not cover."""
        commit = self.compactions.latest() or {"archives": [], "files": []}
        lake_paths = [self.prices_path, self.streamed_prices_path]
        if "write" in commit:
            lake_paths.append(self.compactions.path_of(commit["write"]))
        prices = scan_raw_prices(self.spark, *lake_paths, without=commit["files"])
        if archives := [
            path
            for path in self.price_archive
            if self.qualified(path) not in commit["archives"]
        ]:
            prices = prices.unionByName(
                scan_raw_prices(self.spark, *archives, mixed_types=self.mixed_types)
            )
        return prices

    def raw_coins(self) -> DataFrame:
        return scan_raw_coins(
            self.spark,
            *self.coin_archive,
            self.coins_path,
            mixed_types=self.mixed_types,
        )

    @property
    def watermarks(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/state/watermarks", schemas.COIN_WATERMARKS
        )

    @property
    def coin_dimension(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/marts/coin_dimension", schemas.COIN_DIMENSION
        )

    @property
    def candle_fact(self) -> DatedTable:
        return DatedTable(
            self.spark,
            f"{self.root}/marts/candle_fact",
            schemas.CANDLE_FACT,
            grain=self.grain,
        )

    @property
    def coin_metrics(self) -> DatedTable:
        return DatedTable(
            self.spark,
            f"{self.root}/marts/coin_metrics",
            schemas.COIN_METRICS,
            grain=self.grain,
        )

    @property
    def coin_correlations(self) -> DatedTable:
        path = f"{self.root}/marts/coin_correlations"
        schema = schemas.COIN_CORRELATIONS
        # Every task writes its own date-ordered file to each partition, so use a coarser grain to limit the file count.
        grain = "month" if self.grain == "day" else "year"
        return DatedTable(
            self.spark,
            path,
            schema,
            grain=grain,
            id_columns=schemas.PAIR_KEY,
            is_balanced=True,
        )

    @property
    def coin_history(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/marts/coin_history", schemas.COIN_HISTORY
        )

    def marts(self) -> dict[str, Table]:
        """Return the four marts that a build writes and an export publishes, keyed by name."""
        return {name: getattr(self, name) for name in MARTS}

    def qualified(self, path: str) -> str:
        return filesystem.qualified(self.spark, path)

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded marts, exports and compactions. Deleting them is up to the lake's owner."""
        current_write_id = (self.compactions.latest() or {}).get("write", -1)
        partitioned_tables = [
            table for table in self.marts().values() if isinstance(table, DatedTable)
        ]
        return [
            *(
                folder
                for table in partitioned_tables
                for folder in table.obsolete_folders()
            ),
            *exports.obsolete_folders(self.spark, self.exports_path),
            *(
                self.compactions.path_of(write_id)
                for write_id in self.compactions.writes()
                if write_id < current_write_id
            ),
        ]
