"""Streaming jobs match the batch result regardless of arrival order and are idempotent when a batch is replayed."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    at,
    read_parquet_bytes,
    day,
    price_row,
    raw_coins,
    raw_prices,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql
from tickloom import schemas
from tickloom.functions.time import utc_date
from tickloom.queries.catalog import sql_for
from tickloom.sources.commits import CommitLog
from tickloom.sources.dataset import Dataset
from tickloom.streaming.job import read_file_stream
from tickloom.streaming.merged import FeedSessions
from tickloom.streaming.recomputed import (
    JumpAlerts,
    LiveCandles,
    LoadMatches,
    SlidingRanges,
)
from tickloom.streaming.routing import PayloadLandingJob, PriceQuarantine


def split_into_batch(df, batch_index):
    """Return one of three hash splits, ignoring time and key order. The last is small enough to touch only some days."""
    bucket = F.pmod(F.xxhash64(*df.columns), 100)
    return df.filter(bucket.between(*[(0, 59), (60, 97), (98, 99)][batch_index]))


def process_batch(job, *dfs):
    """Write one batch to each of the job's input streams and process all available data."""
    input_dirs = [f"{job.root}/in box {index}" for index in range(len(dfs))]
    for df, input_dir in zip(dfs, input_dirs):
        df.write.mode("append").parquet(input_dir)
    job.drain(
        *[
            read_file_stream(job.spark, input_dir, df.schema)
            for df, input_dir in zip(dfs, input_dirs)
        ]
    )


def with_crash_before_commit(job_type):
    """Return a job subclass that fails after applying its second batch, before Spark commits it to the checkpoint."""

    class CrashingJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise OSError("power cut")

    return CrashingJob


def test_stream_join_is_independent_of_arrival_order(spark, odd_market_dir, tmp_path):
    dataset = Dataset(spark, odd_market_dir)
    job = LoadMatches(spark, str(tmp_path))
    prices = dataset.raw_prices()
    coins = dataset.raw_coins()
    after_midnight = F.col("_loaded_at").contains("T00:")
    process_batch(job, prices.limit(0), coins.filter(~after_midnight))
    process_batch(job, prices, coins.limit(0))
    process_batch(job, prices.limit(0), coins.filter(after_midnight))
    assert_same_rows(job.read(), run_sql(sql_for("stream_match_loads"), odd_market_dir))


def test_partial_candle_is_emitted_immediately_and_correction_lowers_high(
    spark, tmp_path
):
    job = LiveCandles(spark, str(tmp_path))
    noon = at(hours=12)
    process_batch(job, raw_prices(spark, [price_row("a", at(), None)]))
    assert job.read().isEmpty()
    process_batch(
        job,
        raw_prices(
            spark, [price_row("a", at(), 5.0), price_row("a", noon, 9.0, loaded=at(1))]
        ),
    )
    assert collect_sorted_rows(job.read(), "high_usd", "is_complete_day") == [
        (9.0, False)
    ]
    process_batch(
        job,
        raw_prices(
            spark,
            [
                price_row("a", noon, 6.0, loaded=at(300)),
                price_row("a", noon, 8.0, loaded=at(2)),
            ],
        ),
    )
    assert collect_sorted_rows(job.read(), "high_usd", "n_hourly_points") == [(6.0, 2)]


def test_recompute_ignores_files_not_yet_read_by_stream(spark, tmp_path):
    for hour in range(3):
        raw_prices(spark, [price_row("a", at(hours=hour), 1.0)]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
    job = with_crash_before_commit(LiveCandles)(spark, f"{tmp_path}/job")
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(
            read_file_stream(
                spark, f"{tmp_path}/inbox", schemas.RAW_PRICES, maxFilesPerTrigger="1"
            )
        )
    assert collect_sorted_rows(job.read(), "n_hourly_points") == [(2,)]


def test_correction_retracts_only_alert_in_next_month_partition(spark, tmp_path):
    job = JumpAlerts(spark, str(tmp_path))
    january_end = at(31, hours=-1)
    february_start = at(31)
    process_batch(
        job,
        raw_prices(
            spark,
            [
                price_row("a", january_end, 1.0, loaded=at(32)),
                price_row("a", february_start, 2.0),
            ],
        ),
    )
    assert collect_sorted_rows(job.read()) == [
        ("a", february_start, 2.0, january_end, 1.0, 2.0)
    ]
    process_batch(
        job, raw_prices(spark, [price_row("a", january_end, 2.0, loaded=at(33))])
    )
    assert job.read().isEmpty()


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path))
    process_batch(
        job,
        raw_prices(
            spark, [price_row("a", at(), 1.0), price_row("a", at(hours=12), 1.0)]
        ),
    )
    assert job.read().count() == 2
    process_batch(job, raw_prices(spark, [price_row("a", at(hours=6), None)] * 2))
    assert collect_sorted_rows(job.read()) == [("a", at(), at(hours=12), 4)]


def test_session_extends_into_new_month_without_rewriting_older_partitions(
    spark, tmp_path
):
    job = FeedSessions(spark, str(tmp_path))
    end_of_february = at(59, hours=-1)
    job.apply(
        raw_prices(
            spark, [price_row("a", at(), 1.0), price_row("a", end_of_february, 1.0)]
        ),
        0,
    )
    files_before = read_parquet_bytes(job.table.path)
    job.apply(raw_prices(spark, [price_row("a", at(59, hours=5), 1.0)]), 1)
    assert collect_sorted_rows(job.read()) == [
        ("a", at(), at(), 1),
        ("a", end_of_february, at(59, hours=5), 2),
    ]
    assert files_before.items() < read_parquet_bytes(job.table.path).items()
    assert [
        file.parent.name
        for file in read_parquet_bytes(job.table.path).keys() - files_before
    ] == ["period=2025-03-01"]


def test_sessions_recover_from_crash_between_partition_writes(
    spark, tmp_path, monkeypatch
):
    def crash_after_january(commit_log, write, **record):
        february_dir = tmp_path / "table" / f"write={write}" / "period=2025-02-01"
        february_dir.rename(tmp_path / "never arrived")
        raise OSError("power cut")

    job = FeedSessions(spark, str(tmp_path))
    batch = raw_prices(spark, [price_row("a", at(), 1.0), price_row("a", at(40), 1.0)])
    job.apply(batch, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(CommitLog, "publish", crash_after_january)
        job.apply(batch, 1)
    assert collect_sorted_rows(job.read(), "n_rows") == [(1,), (1,)]
    job.apply(batch, 1)
    assert collect_sorted_rows(job.read()) == [
        ("a", at(), at(), 2),
        ("a", at(40), at(40), 2),
    ]


@pytest.mark.parametrize(
    "job_type", [LiveCandles, SlidingRanges, JumpAlerts, LoadMatches, FeedSessions]
)
def test_single_row_batch_writes_only_affected_dates(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path))
    snapshots = [raw_coins(spark, [])] * (job_type is LoadMatches)
    history = [
        price_row(c, at(n, minutes=m), 1.0 + m, loaded=at(n))
        for c in "ab"
        for n in range(20)
        for m in (0, 1)
    ]
    process_batch(job, raw_prices(spark, history), *snapshots)
    files_before = read_parquet_bytes(tmp_path)
    process_batch(
        job,
        raw_prices(spark, [price_row("a", at(9, minutes=2), 9.0, loaded=at(9))]),
        *snapshots,
    )

    assert files_before.items() < read_parquet_bytes(tmp_path).items()
    for folder, time_column in (
        ("table", job.table.time_column),
        ("seen_files", "day"),
    )[: 1 + (job_type is not FeedSessions)]:
        written_df = spark.read.parquet(
            *map(str, read_parquet_bytes(tmp_path / folder).keys() - files_before)
        )
        dates_df = written_df.select(utc_date(F.col(time_column).cast("timestamp")))
        assert set(collect_sorted_rows(dates_df)) <= {(day(8),), (day(9),), (day(10),)}


def test_raises_when_table_batch_id_is_ahead_of_stream(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path))
    batch = raw_prices(spark, [price_row("a", at(), 1.0)])
    job.apply(batch, 5)
    with pytest.raises(RuntimeError, match="at batch 0"):
        job.apply(batch, 0)


def test_malformed_responses_are_quarantined_exactly_once(
    spark, odd_market_dir, tmp_path
):
    job = PayloadLandingJob(spark, str(tmp_path))
    for _ in range(2):
        job.apply(Dataset(spark, odd_market_dir).chart_payloads(), 0)
    expected_sql = f"SELECT coin_id, payload, _loaded_at FROM ({sql_for('chart_responses')}) WHERE NOT is_readable"
    assert_same_rows(
        spark.read.parquet(job.lake.quarantine_path("chart")).drop("delivery"),
        run_sql(expected_sql, odd_market_dir),
    )


def test_each_price_row_is_routed_exactly_once(spark, odd_market_dir, tmp_path):
    raw_df = Dataset(spark, odd_market_dir).raw_prices()
    job = PriceQuarantine(spark, f"{tmp_path}/job")
    for batch_index in range(3):
        process_batch(job, split_into_batch(raw_df, batch_index))
    assert_same_rows(job.read().drop("outcome"), raw_df)
    assert (
        spark.read.parquet(f"{tmp_path}/job/clean")
        .filter("NOT price_usd BETWEEN 1e-300 AND 1e300 OR price_usd IS NULL")
        .isEmpty()
    )
