"""Streaming jobs that incrementally merge each micro-batch into their previous output, with no other state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.time import shift_ms, utc_date
from tickloom.operators import audits, staging
from tickloom.operators.keyed import distinct_dates, null_safe_anti_join
from tickloom.plans.refresh import merge_coin_dimension
from tickloom.schemas import INSTANT, LONG, STRING, build_schema
from tickloom.session import cached
from tickloom.sources.tables import DatedTable, VersionedTable
from tickloom.streaming.job import MicroBatchJob

_SESSIONS_SCHEMA = build_schema(
    coin_id=STRING, first_at=INSTANT, last_at=INSTANT, n_rows=LONG
)


class LiveDimension(MicroBatchJob):
    """Maintains the current coin dimension from a stream of raw snapshots. The merge is idempotent."""

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/table", schemas.COIN_DIMENSION)

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_coin_dimension(batch_df, self.table)


class PriceBoard(MicroBatchJob):
    """Maintains each coin's latest valid price from a raw price stream. Tolerates duplicates and out-of-order rows."""

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/table", schemas.STAGED_PRICES)

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.rebuild(
            staging.latest_prices(
                self.read().unionByName(staging.clean_prices(batch_df))
            )
        )


class FeedSessions(MicroBatchJob):
    """Sessionizes each coin's feed into periods without an outage. A late row can merge two sessions.

    Sessions are stored by end date. Each batch merges only the sessions within the outage threshold of its
    time range, and rewrites only their old and new end dates. The batch ID is committed atomically with the
    data, so a replayed batch is never counted twice.
    """

    @property
    def table(self) -> DatedTable:
        return DatedTable(
            self.spark, f"{self.root}/table", _SESSIONS_SCHEMA, "last_at", self.grain
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.last_batch_id()
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.root} holds batch {last_batch_id}, but its stream is at batch {batch_id}"
            )
        if last_batch_id == batch_id:
            return
        with cached(
            audits.merge_sessions(audits.to_single_row_sessions(batch_df))
        ) as batch_sessions_df:
            bounds_df = batch_sessions_df.groupBy("coin_id").agg(
                shift_ms(F.min("first_at"), -audits.OUTAGE_MS).alias("from_at"),
                shift_ms(F.max("last_at"), audits.OUTAGE_MS).alias("to_at"),
            )
            if start_date := bounds_df.agg(utc_date(F.min("from_at"))).first()[0]:
                candidates_df = self.table.read_since(start_date).join(
                    bounds_df, "coin_id"
                )
                overlapping_df = candidates_df.filter(
                    "last_at >= from_at AND first_at <= to_at"
                ).select(_SESSIONS_SCHEMA.names)
                self._replace(
                    overlapping_df,
                    audits.merge_sessions(
                        overlapping_df.unionByName(batch_sessions_df)
                    ),
                    batch_id,
                )

    def _replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        with cached(new_df):
            dates = distinct_dates(old_df.unionByName(new_df), utc_date("last_at"))
            retained_df = null_safe_anti_join(
                self.table.read_days(dates), old_df, ["coin_id", "last_at"]
            )
            self.table.write_days(dates, retained_df.unionByName(new_df), batch_id)
