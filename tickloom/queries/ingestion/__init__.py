"""Ingestion queries, from provider responses to landed rows and saved state. All writes go to scratch directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.time import parse_load_timestamp
from tickloom.operators import keyed, staging
from tickloom.plans.lake import Lake
from tickloom.queries.lakes import (
    create_empty_lake,
    create_lake_with_state,
    with_final_watermark,
)
from tickloom.sources import landing
from tickloom.sources.dataset import Dataset
from tickloom.sources.scratch import create_scratch_dir


def scan_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw price rows with the declared schema."""
    return landing.scan_raw_prices(
        spark, Dataset(spark, data_dir).path("raw_prices")
    ).select(schemas.RAW_PRICES.names)


def scan_raw_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw coin snapshot rows with the declared schema."""
    return landing.scan_raw_coins(spark, Dataset(spark, data_dir).path("raw_coins"))
