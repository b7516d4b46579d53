"""Compaction of small landed files into a date-partitioned directory."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom import schemas
from tickloom.functions.time import epoch_ms_to_date
from tickloom.plans.lake import Lake
from tickloom.sources import filesystem
from tickloom.sources.landing import PRICE_MONTH, file_label

COMPACTED_PRICES_SCHEMA = StructType(
    [*schemas.RAW_PRICES, StructField("price_date", schemas.DATE)]
)

# At this sample fraction, a row with about 100,000 duplicates reaches the hot-row threshold.
_SAMPLE_FRACTION = 0.001
_HOT_ROW_MIN_SAMPLE_COUNT = 100


def compact_raw_prices(raw: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with the raw prices, dropping exact duplicates, and read the result back.

    Invalid prices and superseded loads are kept, so staging the output gives the same result as staging ``raw``.
    Rows are shuffled once into evenly sized range partitions, and each date gets one file per range it spans.
    """
    spark = raw.sparkSession
    target_prefix = f"{urlsplit(filesystem.qualified(spark, target)).path}/"
    if any(
        unquote(urlsplit(file).path).startswith(target_prefix)
        for file in raw.inputFiles()
    ):
        raise ValueError(f"{target} holds some of the input, which would be lost")
    prices = _dedupe_hot_rows(raw.select(schemas.RAW_PRICES.names)).withColumn(
        "price_date", epoch_ms_to_date("ts_ms")
    )
    key_cols = ("price_date", "coin_id", "ts_ms")
    value_cols = prices.drop(*key_cols).columns
    is_new = ~F.struct(*value_cols).eqNullSafe(
        F.lag(F.struct(*value_cols)).over(
            Window.partitionBy(*key_cols).orderBy(*value_cols)
        )
    )
    deduped = (
        prices.repartitionByRange(*key_cols)
        .withColumn("is_new", is_new)
        .filter("is_new")
        .drop("is_new")
    )
    filesystem.overwrite(spark, deduped.write.partitionBy("price_date"), target)
    return spark.read.schema(COMPACTED_PRICES_SCHEMA).parquet(target)


def _dedupe_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate heavily repeated rows map-side, so they do not skew a single task.

    Sampling only determines which rows are deduplicated early. Every distinct row is kept.
    """
    row_hash = F.xxhash64(*df.columns)
    sample_counts = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(row_hash).count()
    hot_hashes = [
        value
        for value, _ in sample_counts.filter(
            F.col("count") >= _HOT_ROW_MIN_SAMPLE_COUNT
        ).collect()
    ]
    if not hot_hashes:
        return df
    return df.filter(~row_hash.isin(hot_hashes)).unionByName(
        df.filter(row_hash.isin(hot_hashes)).distinct()
    )


def compact_lake(lake: Lake) -> None:
    """Write and commit a compacted copy of the lake's prices, which later reads use instead of the files it covers.

    Source files and archives are not modified. The previous copy stays current until the new one is committed.
    """
    previous_commit = lake.compactions.latest() or {}
    raw = lake.raw_prices()
    write_id = lake.compactions.next_write()
    compact_raw_prices(raw, lake.compactions.path_of(write_id))
    landed_files = {
        label
        for label in map(file_label, raw.inputFiles())
        if label.startswith(PRICE_MONTH)
    }
    archives = {
        *previous_commit.get("archives", []),
        *map(lake.qualified, lake.price_archive),
    }
    lake.compactions.publish(
        write_id,
        archives=sorted(archives),
        files=sorted({*previous_commit.get("files", []), *landed_files}),
    )


def compaction_report(raw: DataFrame, compacted: DataFrame) -> DataFrame:
    """Report per-date row counts before and after compaction, and the distinct coins and loads in the output."""
    before = raw.groupBy(epoch_ms_to_date("ts_ms").alias("price_date")).agg(
        F.count("*").alias("n_rows_before")
    )
    after = (
        compacted.groupBy("price_date", "coin_id", "_loaded_at")
        .count()
        .groupBy("price_date")
        .agg(
            F.sum("count").alias("n_rows_after"),
            F.count_distinct("coin_id").alias("n_coins"),
            F.count_distinct("_loaded_at").alias("n_loads"),
        )
    )
    return before.join(after, "price_date", "left").fillna(0)
