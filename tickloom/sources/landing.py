"""The append-only landing zone. Landed files are immutable; overlapping records are deduplicated in staging."""

import re
from collections.abc import Collection, Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.time import (
    DAY_MS,
    epoch_ms_to_date,
    date_filter,
    start_of_day_ms,
)
from tickloom.operators.keyed import union_batches
from tickloom.sources import filesystem
from tickloom.sources.drift import scan_mixed_types
from tickloom.sources.tables import (
    conform_to_schema,
    read_parquet_dirs,
    read_if_present,
)

PRICE_MONTH = "price_month"


def _price_month_expr() -> Column:
    return F.trunc(epoch_ms_to_date("ts_ms"), "month")


def scan_raw_prices(
    spark: SparkSession,
    *paths: str,
    mixed_types: bool = False,
    without: Collection[str] = (),
) -> DataFrame:
    """Read all landed price files into one DataFrame, with a ``price_month`` column for partition pruning.

    Missing paths are treated as empty. Set ``mixed_types`` for files written with per-file schema inference.
    ``without`` lists the :func:`file_label` of each file to exclude, and is only for files landed by this library.
    """
    if mixed_types and paths:
        dfs = [scan_mixed_types(spark, schemas.RAW_PRICES, path) for path in paths]
        return union_batches(*dfs).withColumn(PRICE_MONTH, _price_month_expr())
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    # Spark ignores unpartitioned files next to partition directories, so scan them separately.
    unpartitioned_globs = [
        f"{path}/*.parquet"
        for path in existing_paths
        if filesystem.has_glob_match(spark, f"{path}/*=*")
    ]
    scan_paths = existing_paths + [
        pattern
        for pattern in unpartitioned_globs
        if filesystem.has_glob_match(spark, pattern)
    ]

    def scan(*folders: str) -> DataFrame:
        df = read_parquet_dirs(spark, schemas.RAW_PRICES, folders)
        if without and folders:
            excluded_labels = ", ".join(map(repr, without))
            df = df.filter(
                f"substring_index(_metadata.file_path, '/', -2) NOT IN ({excluded_labels})"
            )
        if PRICE_MONTH in df.columns:
            month_col = F.col(PRICE_MONTH)
        else:
            month_col = (
                F.trunc("price_date", "month")
                if "price_date" in df.columns
                else _price_month_expr()
            )
        return df.select(*schemas.RAW_PRICES.names, month_col.alias(PRICE_MONTH))

    return union_batches(*map(scan, scan_paths)) if scan_paths else scan()


def file_label(uri: str) -> str:
    """Return a landed price file's month partition and file name, which identify it regardless of the lake root."""
    return "/".join(uri.split("/")[-2:])


def scan_raw_coins(
    spark: SparkSession, *paths: str, mixed_types: bool = False
) -> DataFrame:
    """Read all landed coin snapshots. Set ``mixed_types`` for files written with per-file schema inference."""
    read_fn = scan_mixed_types if mixed_types else read_if_present
    return union_batches(
        *[
            read_fn(spark, schemas.RAW_COINS, path).select(schemas.RAW_COINS.names)
            for path in paths
        ]
    )


def filter_prices_since(raw_df: DataFrame, start_date: date) -> DataFrame:
    """Return raw prices on or after ``start_date``, using predicates that prune partitions and row groups."""
    if PRICE_MONTH in raw_df.columns:
        raw_df = raw_df.filter(F.col(PRICE_MONTH) >= start_date.replace(day=1))
    return raw_df.filter(F.col("ts_ms") >= start_of_day_ms(start_date))


def prune_prices_to_dates(raw_df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Prune partitions and row groups that cannot contain ``dates``. The result may still include other dates."""
    dates_by_month = {
        month: list(days)
        for month, days in groupby(sorted(dates), lambda day: day.replace(day=1))
    }
    if PRICE_MONTH in raw_df.columns:
        raw_df = raw_df.filter(date_filter(PRICE_MONTH, dates_by_month))
    ranges_ms = [
        (start_of_day_ms(days[0]), start_of_day_ms(days[-1]) + DAY_MS)
        for days in dates_by_month.values()
    ]
    return raw_df.filter(
        " OR ".join(f"(ts_ms >= {start} AND ts_ms < {end})" for start, end in ranges_ms)
        or "false"
    )


def build_price_writer(df: DataFrame) -> DataFrameWriter:
    """Build a raw price writer that partitions by month, sorts by timestamp and produces evenly sized files."""
    return (
        conform_to_schema(df, schemas.RAW_PRICES)
        .withColumn(PRICE_MONTH, _price_month_expr())
        .hint("rebalance", PRICE_MONTH)
        .sortWithinPartitions(PRICE_MONTH, "ts_ms")
        .write.partitionBy(PRICE_MONTH)
    )


def land_prices(df: DataFrame, path: str, loaded_at: str) -> bool:
    """Append a batch with a single load timestamp. An empty batch writes nothing and returns False."""
    if df.isEmpty():
        return False
    build_price_writer(df.withColumn("_loaded_at", F.lit(loaded_at))).mode(
        "append"
    ).parquet(path)
    return True


def land_coin_snapshot(df: DataFrame, path: str, loaded_at: str) -> None:
    """Append a snapshot with a single load timestamp, cast to the raw coins schema."""
    conform_to_schema(
        df.withColumn("_loaded_at", F.lit(loaded_at)), schemas.RAW_COINS
    ).write.mode("append").parquet(path)


def quarantine(responses: DataFrame, path: str, delivery: str) -> None:
    """Write malformed responses unchanged to one partition per run or batch. A retry overwrites its partition."""
    partition_dir = f"{path}/delivery={re.sub(r'[^0-9A-Za-z]', '-', delivery)}"
    filesystem.overwrite(
        responses.sparkSession, responses.hint("rebalance").write, partition_dir
    )
