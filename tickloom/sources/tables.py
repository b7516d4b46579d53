"""Tables backed by plain Parquet. Each assumes a single writer and is left unchanged if a write fails.

A ``VersionedTable`` is always fully rewritten. A ``DatedTable`` is partitioned by date, so
an update writes only the affected days.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.time import date_filter_sql, date_filter, utc_date
from tickloom.operators.keyed import distinct_dates, null_safe_anti_join
from tickloom.session import cached, create_small_dataframe
from tickloom.sources import filesystem
from tickloom.sources.commits import CommitLog

Grain = Literal["year", "month", "day"]

_VERSION_MARKER = "_version-"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, so that all of a table's files share one schema."""
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )


def read_parquet_dirs(
    spark: SparkSession, schema: StructType, folders: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if ``folders`` is empty."""
    reader = spark.read.schema(schema).options(**options)
    return (
        reader.parquet(*folders)
        if folders
        else create_small_dataframe(spark, [], schema)
    )


def read_if_present(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    return read_parquet_dirs(
        spark, schema, [folder] if filesystem.exists(spark, folder) else []
    )


@dataclass(frozen=True)
class Table(ABC):
    spark: SparkSession
    path: str
    schema: StructType

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has a committed write."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""

    @abstractmethod
    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""


@dataclass(frozen=True)
class VersionedTable(Table):
    """A table whose writes alternate between two directories and are committed by a version marker file."""

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 if there is none."""
        markers = filesystem.list_matching_names(
            self.spark, f"{self.path}/slot-*/{_VERSION_MARKER}*"
        )
        return max(
            (int(name.removeprefix(_VERSION_MARKER)) for name in markers), default=-1
        )

    def exists(self) -> bool:
        return self.version() >= 0

    def read(self) -> DataFrame:
        version = self.version()
        return read_parquet_dirs(
            self.spark, self.schema, [self._folder(version)] if version >= 0 else []
        )

    def rebuild(self, df: DataFrame) -> None:
        version = self.version() + 1
        filesystem.overwrite(
            self.spark, conform_to_schema(df, self.schema).write, self._folder(version)
        )
        filesystem.touch(
            self.spark, f"{self._folder(version)}/{_VERSION_MARKER}{version}"
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % 2}"


@dataclass(frozen=True)
class _Contents:
    """Table manifest that maps each ISO date to a write ID: its entry in ``patches``, or ``base`` by default."""

    grain: Grain
    base: int = -1
    patches: dict[str, int] = field(default_factory=dict)
    folders: list[tuple[int, str]] = field(default_factory=list)
    """The (write ID, period start date) of each partition that may contain live rows."""

    batch_id: int = -1

    def period_of(self, day: str) -> str:
        return {"year": f"{day[:4]}-01-01", "month": f"{day[:7]}-01", "day": day}[
            self.grain
        ]

    def patched(
        self, write_id: int, dates: Iterable[date], periods: list[str]
    ) -> "_Contents":
        patches = {**self.patches, **{day.isoformat(): write_id for day in dates}}
        patch_partitions = {
            (owner_id, self.period_of(day)) for day, owner_id in patches.items()
        }
        overwritten_periods = patches if self.grain == "day" else ()
        live_partitions = [
            (owner_id, period)
            for owner_id, period in [
                *self.folders,
                *((write_id, period) for period in periods),
            ]
            if (owner_id, period) in patch_partitions
            or (owner_id == self.base and period not in overwritten_periods)
        ]
        return replace(self, patches=patches, folders=live_partitions)


@dataclass(frozen=True)
class DatedTable(Table):
    """A table keyed by ``id_columns`` and ``time_column``. Updates write only the affected days; files are immutable.

    Each write goes to a new directory and becomes visible once a commit maps its days to it, so a job that
    fails at any point leaves the table unchanged. ``grain`` is the partition granularity and is fixed when
    the table is created. Superseded rows are filtered out on read until the next rebuild.
    """

    time_column: str = "price_date"
    grain: Grain = "month"
    id_columns: tuple[str, ...] = ("coin_id",)

    is_balanced: bool = False
    """Skip the rebalance shuffle. Set this when each input task already holds plenty of rows for every period."""

    def exists(self) -> bool:
        return self._commits.latest() is not None

    def last_batch_id(self) -> int:
        """Return the last ``batch_id`` committed by :meth:`write_days`, or -1 if there is none."""
        return self._contents().batch_id

    def read(self) -> DataFrame:
        return self._read(self._contents(), lambda period: True)

    def read_days(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for ``dates`` without listing files in other partitions."""
        manifest = self._contents()
        periods = {manifest.period_of(day.isoformat()) for day in dates}
        df = self._read(manifest, periods.__contains__)
        return (
            df.withColumn("_day", self._day())
            .filter(date_filter("_day", dates))
            .drop("_day")
        )

    def read_since(self, start_date: date) -> DataFrame:
        manifest = self._contents()
        start_period = manifest.period_of(start_date.isoformat())
        return self._read(manifest, lambda period: period >= start_period).filter(
            self._day() >= start_date
        )

    def newest_date(self) -> date | None:
        """Return the latest date in the table without scanning older partitions."""
        manifest = self._contents()
        for period in sorted({period for _, period in manifest.folders}, reverse=True):
            max_date = (
                self._read(manifest, period.__eq__).agg(F.max(self._day())).first()[0]
            )
            if max_date is not None:
                return max_date
        return None

    def rebuild(self, df: DataFrame) -> None:
        grain = self._contents().grain
        write_id, periods = self._write(df, grain)
        self._commits.publish(
            write_id,
            contents=asdict(
                _Contents(grain, write_id, {}, [(write_id, p) for p in periods])
            ),
        )

    def write_days(
        self, dates: Iterable[date], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite ``dates`` with ``df``. A streaming ``batch_id`` is committed atomically with the data."""
        manifest = (
            self._contents()
            if batch_id is None
            else replace(self._contents(), batch_id=batch_id)
        )
        write_id, periods = self._write(df, manifest.grain)
        self._commits.publish(
            write_id, contents=asdict(manifest.patched(write_id, dates, periods))
        )

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert by key using delete and insert. Existing rows with no match in the batch are retained."""
        with cached(conform_to_schema(batch_df, self.schema)) as updates_df:
            dates = distinct_dates(updates_df, self._day())
            retained_df = null_safe_anti_join(
                self.read_days(dates), updates_df, [*self.id_columns, self.time_column]
            )
            self.write_days(dates, retained_df.unionByName(updates_df))

    def replace_days(
        self, coin_days_df: DataFrame, dates: Collection[date], df: DataFrame
    ) -> None:
        """Overwrite the given ``(coin_id, day)`` pairs with the matching rows of ``df``. ``dates`` lists their days.

        Unlike :meth:`upsert`, this deletes existing rows for those pairs that are missing from ``df``.
        """
        join_keys = ["coin_id", "day"]
        retained_df = (
            self.read_days(dates)
            .withColumn("day", self._day())
            .join(coin_days_df, join_keys, "left_anti")
        )
        updates_df = df.withColumn("day", self._day()).join(
            coin_days_df, join_keys, "left_semi"
        )
        self.write_days(dates, retained_df.unionByName(updates_df))

    def obsolete_folders(self) -> list[str]:
        """List write directories with no live rows. They can be deleted once readers of older snapshots finish."""
        latest_write_id = (self._commits.latest() or {}).get("write", -1)
        unreferenced_ids = set(self._commits.writes()) - {
            write_id for write_id, _ in self._contents().folders
        }
        return [
            self._commits.path_of(write_id)
            for write_id in sorted(unreferenced_ids)
            if write_id < latest_write_id
        ]

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _contents(self) -> _Contents:
        commit = self._commits.latest()
        return _Contents(**commit["contents"]) if commit else _Contents(self.grain)

    def _day(self) -> Column:
        is_date = self.schema[self.time_column].dataType == schemas.DATE
        return F.col(self.time_column) if is_date else utc_date(self.time_column)

    def _write(self, df: DataFrame, grain: Grain) -> tuple[int, list[str]]:
        write_id = self._commits.next_write()
        period_col = self._day() if grain == "day" else F.trunc(self._day(), grain)
        with_period_df = conform_to_schema(df, self.schema).withColumn(
            "period", period_col
        )
        balanced_df = (
            with_period_df
            if self.is_balanced
            else with_period_df.hint("rebalance", "period")
        )
        sorted_df = balanced_df.sortWithinPartitions(
            "period", self.time_column, *self.id_columns
        )
        writer = sorted_df.write.partitionBy("period").option(
            "compression", filesystem.MART_COMPRESSION
        )
        writer.parquet(self._commits.path_of(write_id))
        partition_names = filesystem.list_matching_names(
            self.spark, f"{self._commits.path_of(write_id)}/period=*"
        )
        return write_id, [name.removeprefix("period=") for name in partition_names]

    def _read(
        self, manifest: _Contents, period_filter: Callable[[str], bool]
    ) -> DataFrame:
        partitions = [
            (write_id, period)
            for write_id, period in manifest.folders
            if period_filter(period)
        ]
        partition_dirs = [
            f"{self._commits.path_of(write_id)}/period={period}"
            for write_id, period in partitions
        ]
        df = read_parquet_dirs(
            self.spark, self.schema, partition_dirs, basePath=self.path
        )
        dates_by_write = defaultdict(list)
        for day, write_id in manifest.patches.items():
            if period_filter(manifest.period_of(day)):
                dates_by_write[write_id].append(date.fromisoformat(day))
        if partition_dirs and dates_by_write:
            when_clauses = " ".join(
                f"WHEN {write_id} THEN {date_filter_sql('_day', days)}"
                for write_id, days in dates_by_write.items()
            )
            is_patched_sql = date_filter_sql("_day", chain(*dates_by_write.values()))
            df = df.withColumn("_day", self._day()).filter(
                f"CASE write {when_clauses} ELSE ({is_patched_sql}) IS NOT TRUE END"
            )
        return df.select(self.schema.names)
