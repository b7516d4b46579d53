"""Streaming jobs that append each input row exactly once to one of two output directories."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from tickloom import schemas
from tickloom.functions.numeric import is_finite
from tickloom.operators import payloads
from tickloom.plans.ingest import save_watermarks
from tickloom.plans.lake import Lake
from tickloom.session import cached, run_in_parallel
from tickloom.sources import filesystem
from tickloom.sources.landing import build_price_writer, quarantine, scan_raw_prices
from tickloom.sources.tables import read_if_present
from tickloom.streaming.job import SOURCE_FILE_COLUMN, MicroBatchJob, StreamJob

ACCEPTED = "accepted"

_REJECTED_PRICES_SCHEMA = StructType(
    [*schemas.RAW_PRICES, StructField("outcome", schemas.STRING)]
)


class PayloadLandingJob(MicroBatchJob):
    """Ingests a stream of price responses into the lake at the job's root and updates the lake's watermarks.

    Retries are idempotent: each batch writes to its own directories, and watermarks never decrease. A retried
    batch does not overwrite committed price files, since other streams may already have read them.
    """

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.root)

    def read(self) -> DataFrame:
        return self.lake.raw_prices().select(schemas.RAW_PRICES.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.lake.streamed_prices_path}/batch={batch_id}"
        with cached(
            payloads.parse_charts(batch_df.drop(SOURCE_FILE_COLUMN))
        ) as parsed_df:
            malformed_df = payloads.unreadable(parsed_df)
            price_writer = build_price_writer(payloads.chart_rows(parsed_df))
            actions = [
                partial(
                    quarantine,
                    malformed_df,
                    self.lake.quarantine_path("chart"),
                    f"batch {batch_id}",
                )
            ]
            if not filesystem.exists(self.spark, f"{batch_path}/_SUCCESS"):
                actions.append(
                    partial(filesystem.overwrite, self.spark, price_writer, batch_path)
                )
            run_in_parallel(self.spark, *actions)
        save_watermarks(self.lake.watermarks, scan_raw_prices(self.spark, batch_path))


def classify_raw_price() -> Column:
    """Return the rejection reason for a raw price, or ``accepted`` if it is valid."""
    price = F.col("price_usd")
    return (
        F.when(price.isNull(), "null_price")
        .when(~is_finite(price), "not_finite")
        .when(price <= 0, "not_positive")
        .otherwise(ACCEPTED)
    )


class PriceQuarantine(StreamJob):
    """Passes valid raw prices through unchanged and quarantines invalid ones with their rejection reason.

    Both outputs use Spark's built-in file sink, whose commit log hides the files of failed batches from readers.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        classified_df = stream.drop(SOURCE_FILE_COLUMN).withColumn(
            "outcome", classify_raw_price()
        )
        routes = {
            "clean": classified_df.filter(F.col("outcome") == ACCEPTED).drop("outcome"),
            "quarantine": classified_df.filter(F.col("outcome") != ACCEPTED),
        }
        return {
            name: df.writeStream.format("parquet").option("path", f"{self.root}/{name}")
            for name, df in routes.items()
        }

    def read(self) -> DataFrame:
        """Return the union of clean and quarantined rows, with an ``outcome`` column."""
        clean_df = read_if_present(self.spark, schemas.RAW_PRICES, f"{self.root}/clean")
        rejected_df = read_if_present(
            self.spark, _REJECTED_PRICES_SCHEMA, f"{self.root}/quarantine"
        )
        return clean_df.withColumn("outcome", F.lit(ACCEPTED)).unionByName(rejected_df)
