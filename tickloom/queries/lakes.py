"""Scratch lakes for queries that write data, so that they never write to the input directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.lake import Lake
from tickloom.sources.dataset import Dataset
from tickloom.sources.scratch import create_scratch_dir

RECENT_PERIOD = timedelta(days=7)


def split_earlier_and_recent(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those loaded at least a week before the latest load and those loaded since."""
    max_loaded_at = raw.agg(F.max("_loaded_at")).first()[0]
    cutoff = (
        (datetime.fromisoformat(max_loaded_at) - RECENT_PERIOD).isoformat()
        if max_loaded_at
        else ""
    )
    return raw.filter(F.col("_loaded_at") <= cutoff), raw.filter(
        F.col("_loaded_at") > cutoff
    )


def create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, create_scratch_dir(spark, "lake"))


def create_lake_from_raw(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with an empty warehouse that reads the raw tables in ``data_dir`` in place."""
    dataset = Dataset(spark, data_dir)
    return Lake(
        spark,
        create_scratch_dir(spark, "lake"),
        (dataset.path("raw_prices"),),
        (dataset.path("raw_coins"),),
    )


def create_lake_with_state(dataset: Dataset) -> Lake:
    """Create a lake with the dataset's watermarks and no raw data."""
    lake = create_empty_lake(dataset.spark)
    lake.watermarks.rebuild(dataset.coin_watermarks())
    return lake


def with_final_watermark(df: DataFrame, lake: Lake) -> DataFrame:
    """Add each coin's saved watermark as ``final_watermark_s``."""
    return df.join(
        lake.watermarks.read().withColumnRenamed("watermark_s", "final_watermark_s"),
        "coin_id",
        "left",
    )
