"""Streaming jobs that need recomputation, because a correction can invalidate a previous high or alert.

After each micro-batch, the affected (coin, date) keys are recomputed from all rows processed so far
and overwritten in the output table. Landed files are immutable, so the input is not copied: the job
only keeps an index of processed files and the dates they contain, and re-reads the relevant files.
Source files must therefore not be moved or deleted.
"""

from abc import abstractmethod
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.time import (
    epoch_ms_to_date,
    date_filter,
    parse_load_timestamp,
    utc_date,
)
from tickloom.operators import audits, candles, staging, ticks, trailing
from tickloom.operators.keyed import distinct_dates, union_batches
from tickloom.schemas import DATE, DOUBLE, INSTANT, INT, LONG, STRING, build_schema
from tickloom.session import cached, run_in_parallel
from tickloom.sources.landing import prune_prices_to_dates
from tickloom.sources.tables import DatedTable, read_parquet_dirs
from tickloom.streaming.job import SOURCE_FILE_COLUMN, MicroBatchJob

_SEEN_FILES_SCHEMA = build_schema(source=INT, file=STRING, day=DATE)


class RecomputingJob(MicroBatchJob):
    schema: StructType
    """The output table schema. Rows are grouped for overwrite by coin and the UTC date of ``time_column``."""

    time_column: str

    sources: tuple[StructType, ...] = (schemas.RAW_PRICES,)
    """The schemas of the input file streams, in the order the streams are passed."""

    reach: tuple[int, ...] = (0,)
    """Offsets, in days, from an output date to the input dates it depends on."""

    def day(self) -> Column:
        """Return the expression that assigns a date to an input row."""
        return epoch_ms_to_date("ts_ms")

    def narrow(self, df: DataFrame, dates: set[date]) -> DataFrame:
        """Prune the scan to skip data that cannot contain any of the given dates."""
        return prune_prices_to_dates(df, dates)

    @abstractmethod
    def derive(self, *input_dfs: DataFrame) -> DataFrame:
        """Compute the output rows from one input DataFrame per source."""

    @property
    def table(self) -> DatedTable:
        return DatedTable(
            self.spark, f"{self.root}/table", self.schema, self.time_column, self.grain
        )

    @property
    def seen_files(self) -> DatedTable:
        """The index of processed files by date. Each batch reads and writes only the dates it needs."""
        return DatedTable(
            self.spark,
            f"{self.root}/seen_files",
            _SEEN_FILES_SCHEMA,
            "day",
            "year",
            ("source", "file"),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        index_cols = [
            "coin_id",
            F.col(SOURCE_FILE_COLUMN).alias("file"),
            self.day().alias("day"),
        ]
        index_streams = [
            stream.select(F.lit(source_id).alias("source"), *index_cols)
            for source_id, stream in enumerate(streams)
        ]
        return super().writers(union_batches(*index_streams))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduplicated_df:
            if dates := distinct_dates(deduplicated_df, "day"):
                new_files_df = deduplicated_df.drop("coin_id")
                file_index_df = (
                    self.seen_files.read_days(dates)
                    .unionByName(new_files_df)
                    .distinct()
                )
                run_in_parallel(
                    self.spark,
                    lambda: self.seen_files.write_days(dates, file_index_df),
                    lambda: self._recompute(
                        deduplicated_df.select("coin_id", "day"), dates, new_files_df
                    ),
                )

    def _recompute(
        self, changed_keys_df: DataFrame, dates: list[date], new_files_df: DataFrame
    ) -> None:
        # Offsets from a changed date to the output dates it can affect, and to the input dates those outputs need.
        output_offsets = {-offset for offset in self.reach}
        input_offsets = {
            output_offset + offset
            for output_offset in output_offsets
            for offset in self.reach
        }
        input_dfs = [
            df.withColumn("day", self.day()).join(
                _shift_coin_days(changed_keys_df, input_offsets),
                ["coin_id", "day"],
                "left_semi",
            )
            for df in self._seen_rows(new_files_df, _shift_dates(dates, input_offsets))
        ]
        self.table.replace_days(
            _shift_coin_days(changed_keys_df, output_offsets),
            _shift_dates(dates, output_offsets),
            self.derive(*input_dfs),
        )

    def _seen_rows(self, new_files_df: DataFrame, dates: set[date]) -> list[DataFrame]:
        """Return one DataFrame per source with all rows seen for the given dates, and possibly others.

        Only file paths are collected to the driver, and any scan would have to list those anyway.
        """
        file_index_df = self.seen_files.read_days(dates).unionByName(
            new_files_df.filter(date_filter("day", dates))
        )
        file_rows = file_index_df.select("source", "file").distinct().collect()
        source_dfs = [
            read_parquet_dirs(
                self.spark,
                schema,
                [unquote(row.file) for row in file_rows if row.source == source_id],
            )
            for source_id, schema in enumerate(self.sources)
        ]
        return [self.narrow(df, dates) for df in source_dfs]


def _shift_dates(dates: list[date], offsets: set[int]) -> set[date]:
    return {
        day + timedelta(days=offset)
        for day in dates
        for offset in offsets
        if (date.max - day).days >= offset
    }


def _shift_coin_days(coin_days_df: DataFrame, offsets: set[int]) -> DataFrame:
    return coin_days_df.withColumn(
        "day",
        F.explode(F.array(*[F.date_add("day", offset) for offset in sorted(offsets)])),
    )


class LiveCandles(RecomputingJob):
    """Maintains the candle fact table from all raw prices processed so far, including the incomplete day."""

    schema = schemas.CANDLE_FACT
    time_column = "price_date"

    def derive(self, raw_prices_df: DataFrame) -> DataFrame:
        return candles.build_candle_fact(raw_prices_df)


class SlidingRanges(RecomputingJob):
    """Computes the high, low and mean price over 24-hour windows that slide every six hours."""

    schema = build_schema(
        coin_id=STRING,
        window_start=INSTANT,
        high_usd=DOUBLE,
        low_usd=DOUBLE,
        mean_usd=DOUBLE,
        n_points=LONG,
    )
    time_column = "window_start"
    reach = (0, 1)

    def derive(self, raw_prices_df: DataFrame) -> DataFrame:
        return trailing.sliding_ranges(
            staging.stage_prices(raw_prices_df.drop(*staging.GAUGE_COLUMNS))
        )


class JumpAlerts(RecomputingJob):
    """Detects sudden price jumps and retracts alerts that later data invalidates."""

    schema = build_schema(
        coin_id=STRING,
        price_at=INSTANT,
        price_usd=DOUBLE,
        previous_at=INSTANT,
        previous_usd=DOUBLE,
        ratio=DOUBLE,
    )
    time_column = "price_at"
    reach = (-1, 0)

    def derive(self, raw_prices_df: DataFrame) -> DataFrame:
        return ticks.price_jumps(
            staging.stage_prices(raw_prices_df.drop(*staging.GAUGE_COLUMNS))
        )


class LoadMatches(RecomputingJob):
    """Joins each coin's price loads to the snapshots from the same run. Either stream may lag by any amount."""

    schema = build_schema(
        coin_id=STRING,
        loaded_at=INSTANT,
        n_price_rows=LONG,
        n_snapshot_rows=LONG,
        snapshot_at=INSTANT,
    )
    time_column = "loaded_at"
    sources = (schemas.RAW_PRICES, schemas.RAW_COINS)
    reach = (0, 1)

    def day(self) -> Column:
        return utc_date(parse_load_timestamp())

    def narrow(self, df: DataFrame, dates: set[date]) -> DataFrame:
        """Return the input unchanged. Each load is written to separate files, so file pruning is sufficient."""
        return df

    def derive(self, raw_prices_df: DataFrame, raw_coins_df: DataFrame) -> DataFrame:
        return audits.match_loads(raw_prices_df, raw_coins_df)
