import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NAN,
    at,
    read_parquet_bytes,
    day,
    price_row,
    raw_prices,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows
from tickloom.operators.staging import stage_prices
from tickloom.plans.compaction import compact_raw_prices
from tickloom.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from tickloom.session import create_small_dataframe
from tickloom.sources import drift, exports, filesystem, landing, scratch
from tickloom.sources.tables import DatedTable, VersionedTable

DAILY_SCHEMA = build_schema(coin_id=STRING, price_date=DATE, value=DOUBLE)


def make_daily_df(spark, *rows):
    return create_small_dataframe(
        spark,
        [(coin, day(day_offset), value) for coin, day_offset, value in rows],
        DAILY_SCHEMA,
    )


def make_high_entropy_month_df(spark):
    """Build 30,000 rows of random, full-precision doubles."""
    rng = random.Random(0)
    return make_daily_df(
        spark,
        *[
            (f"coin{n}", day_offset, rng.uniform(-1, 1))
            for day_offset in range(30)
            for n in range(1_000)
        ],
    )


def with_task_failure(df):
    """Return a DataFrame that fails inside a task, after the write has started."""
    return df.repartition(1).filter(
        F.assert_true(F.spark_partition_id() < 0, "executor lost").isNull()
    )


@pytest.mark.parametrize("grain", ["month", "day"])
def test_upsert_replaces_by_key_and_leaves_other_partitions_unchanged(
    spark, tmp_path, grain
):
    table = DatedTable(spark, f"{tmp_path}/table", DAILY_SCHEMA, grain=grain)
    assert (table.exists(), table.newest_date(), table.read().count()) == (
        False,
        None,
        0,
    )
    table.rebuild(make_daily_df(spark, ("a", 0, 1.0), ("a", 40, 2.0), ("b", 40, 3.0)))
    initial_files = read_parquet_bytes(tmp_path)

    for reopen_grain in ("month", "day"):
        table = DatedTable(spark, table.path, DAILY_SCHEMA, grain=reopen_grain)
        table.upsert(make_daily_df(spark, ("a", 40, 9.0), ("c", 70, 4.0)))
        assert_same_rows(
            table.read(),
            make_daily_df(
                spark, ("a", 0, 1.0), ("a", 40, 9.0), ("b", 40, 3.0), ("c", 70, 4.0)
            ),
        )
    assert initial_files.items() < read_parquet_bytes(tmp_path).items()
    assert "period=2025-01-01" not in {
        file.parent.name for file in read_parquet_bytes(tmp_path).keys() - initial_files
    }
    assert table.obsolete_folders() == [f"{table.path}/write=1"]
    assert table.newest_date() == day(70)


def test_overlapping_upserts_of_non_contiguous_dates_keep_latest_row_per_key(
    spark, tmp_path
):
    table, expected = DatedTable(
        spark, f"{tmp_path}/table", DAILY_SCHEMA
    ), dict.fromkeys(range(60), 0.0)
    table.rebuild(make_daily_df(spark, *[("a", *entry) for entry in expected.items()]))
    for value, day_offsets in enumerate(
        [range(0, 70, 2), range(20, 40), range(0, 70, 3)], 1
    ):
        table.upsert(
            make_daily_df(
                spark, *[("a", day_offset, float(value)) for day_offset in day_offsets]
            )
        )
        expected |= dict.fromkeys(day_offsets, value)
    assert collect_sorted_rows(table.read()) == [
        ("a", day(day_offset), value) for day_offset, value in sorted(expected.items())
    ]
    assert collect_sorted_rows(
        table.read_days([day(1), day(22), day(33)]), "value"
    ) == [(0.0,), (2.0,), (3.0,)]


def test_partitioned_table_compresses_losslessly_below_raw_value_size(spark, tmp_path):
    df = make_high_entropy_month_df(spark)
    table = DatedTable(spark, f"{tmp_path}/table", DAILY_SCHEMA)
    table.rebuild(df)
    assert sum(map(len, read_parquet_bytes(tmp_path).values())) < 8 * 30_000
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_deleting_last_row_empties_partition(spark, tmp_path):
    table = DatedTable(spark, f"{tmp_path}/a table", DAILY_SCHEMA)
    table.rebuild(make_daily_df(spark, ("a", 0, 1.0), ("a", 40, 2.0)))
    keys_df = create_small_dataframe(
        spark, [("a", day(40))], build_schema(coin_id=STRING, day=DATE)
    )
    table.replace_days(keys_df, [day(40)], make_daily_df(spark, ("a", 41, 5.0)))
    assert collect_sorted_rows(table.read()) == [("a", day(0), 1.0)]
    assert table.newest_date() == day(0)


@pytest.mark.parametrize("table_type", [VersionedTable, DatedTable])
def test_failed_rebuild_leaves_previous_version_readable(spark, tmp_path, table_type):
    table = table_type(spark, f"{tmp_path}/table", DAILY_SCHEMA)
    table.rebuild(make_daily_df(spark, ("a", 0, 1.0)))
    with pytest.raises(Exception, match="executor lost"):
        table.rebuild(with_task_failure(make_daily_df(spark, ("a", 0, 2.0))))
    assert collect_sorted_rows(table.read()) == [("a", day(0), 1.0)]

    for _ in range(3):
        table.rebuild(
            table.read().withColumn("price_date", F.date_add("price_date", 20))
        )
    assert collect_sorted_rows(table.read()) == [("a", day(60), 1.0)]


@pytest.mark.parametrize("name", ["mine", "mine/notes.txt"])
def test_export_does_not_overwrite_unmanaged_files(spark, tmp_path, name):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        exports.export_marts(spark, {name: make_daily_df(spark)}, str(tmp_path))
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


def test_reexport_overwrites_old_rows_and_preserves_schema(spark, tmp_path):
    assert exports.export_marts(
        spark, {"mart": make_daily_df(spark, ("a", 0, 1.0))}, str(tmp_path)
    ) == {"mart": 1}
    assert exports.export_marts(
        spark, {"mart": make_daily_df(spark)}, str(tmp_path)
    ) == {"mart": 0}
    assert exports.read_mart(spark, str(tmp_path), "mart").schema == DAILY_SCHEMA


def test_export_compresses_losslessly_below_raw_value_size(spark, tmp_path):
    df = make_high_entropy_month_df(spark).coalesce(1)
    exports.export_marts(spark, {"mart": df}, str(tmp_path))
    assert sum(map(len, read_parquet_bytes(tmp_path).values())) < 8 * 30_000
    assert pq.read_table(tmp_path / "mart").to_pylist() == df.toArrow().to_pylist()


def test_failed_export_leaves_all_previous_exports_readable(spark, tmp_path):
    old_df = make_daily_df(spark, ("a", 0, 1.0))
    new_df = make_daily_df(spark, ("a", 0, 2.0))
    exports.export_marts(spark, {"first": old_df, "second": old_df}, str(tmp_path))
    with pytest.raises(Exception, match="executor lost"):
        exports.export_marts(
            spark, {"first": new_df, "second": with_task_failure(new_df)}, str(tmp_path)
        )
    for name in ("first", "second"):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), old_df)


def test_export_interrupted_between_renames_leaves_previous_export_readable(
    spark, tmp_path, monkeypatch
):
    exports.export_marts(
        spark, {"mart": make_daily_df(spark, ("a", 0, 1.0))}, str(tmp_path)
    )
    remaining_moves = [filesystem.move]
    monkeypatch.setattr(filesystem, "move", lambda *args: remaining_moves.pop()(*args))
    with pytest.raises(IndexError):
        exports.export_marts(spark, {"mart": make_daily_df(spark)}, str(tmp_path))
    assert exports.read_mart(spark, str(tmp_path), "mart").count() == 1


def test_landing_appends_with_one_load_timestamp_per_batch_and_skips_empty_batches(
    spark, tmp_path
):
    landing_dir = tmp_path / "prices"
    prices_df = raw_prices(
        spark, [price_row("a", at(0), None), price_row("a", at(40), 1.0)]
    )
    assert not landing.land_prices(prices_df.limit(0), str(landing_dir), "first")
    assert (
        not landing_dir.exists()
        and landing.scan_raw_prices(spark, str(landing_dir)).isEmpty()
    )

    assert landing.land_prices(prices_df, str(landing_dir), "first")
    first_batch_files = read_parquet_bytes(landing_dir)
    assert landing.land_prices(prices_df, str(landing_dir), "second")
    assert first_batch_files.items() < read_parquet_bytes(landing_dir).items()
    assert (
        collect_sorted_rows(
            landing.scan_raw_prices(spark, str(landing_dir)), "_loaded_at"
        )
        == [("first",)] * 2 + [("second",)] * 2
    )


def test_scan_reads_unpartitioned_files_alongside_landed_batches(spark, tmp_path):
    raw_prices(spark, [price_row("loose", at(), 1.0)]).write.mode("append").parquet(
        str(tmp_path)
    )
    landing.land_prices(
        raw_prices(spark, [price_row("landed", at(), 1.0)]),
        str(tmp_path),
        at(1).isoformat(),
    )
    assert collect_sorted_rows(
        landing.scan_raw_prices(spark, str(tmp_path)), "coin_id"
    ) == [("landed",), ("loose",)]


@pytest.mark.parametrize("n_files", [5, 63, 64])
def test_files_with_schema_drift_are_read_as_one_table(spark, tmp_path, n_files):
    input_dir = tmp_path / "with space"
    input_dir.mkdir()
    file_contents = [
        {"coin_id": ["long"], "rank": [2**60 + 1], "supply": [5]},
        {
            "supply": [0.5, NAN, None],
            "rank": [7.0, 7.5, NAN],
            "coin_id": ["whole", "fraction", "nan"],
            "extra": [1, 2, 3],
        },
        {"coin_id": ["untyped"], "rank": [None], "supply": [None]},
        {"coin_id": ["narrow"], "rank": pa.array([3], pa.int32())},
        *[{"coin_id": ["unsigned"], "rank": pa.array([2**32 - 1], pa.uint32())}]
        * (n_files - 4),
    ]
    for file_index, columns in enumerate(file_contents):
        pq.write_table(pa.table(columns), input_dir / f"[{file_index}].parquet")

    schema = build_schema(coin_id=STRING, rank=LONG, supply=DOUBLE)
    expected = [
        ("long", 2**60 + 1, 5.0),
        ("whole", 7, 0.5),
        ("fraction", None, NAN),
        ("nan", None, None),
        ("untyped", None, None),
        ("narrow", 3, None),
        *[("unsigned", 2**32 - 1, None)] * (n_files - 4),
    ]
    assert_same_rows(
        drift.scan_mixed_types(spark, schema, str(input_dir)),
        create_small_dataframe(spark, expected, schema),
    )
    assert drift.scan_mixed_types(spark, schema, f"{tmp_path}/missing").isEmpty()


def test_compaction_drops_only_exact_duplicates_and_is_idempotent(spark, tmp_path):
    distinct_rows = [
        price_row("a", at(), NAN),
        price_row("a", at(), None),
        price_row("a", at(), 1.0),
        price_row("a", at(), 1.0, loaded=at(9)),
        price_row("a", at(1), 2.0),
    ]
    raw_df = raw_prices(spark, distinct_rows * 3)
    for _ in range(2):
        compacted_df = compact_raw_prices(raw_df, f"{tmp_path}/copy")
        assert_same_rows(
            compacted_df.drop("price_date"), raw_prices(spark, distinct_rows)
        )
    assert_same_rows(stage_prices(compacted_df), stage_prices(raw_df))
    assert sorted(file.parent.name for file in read_parquet_bytes(tmp_path)) == [
        "price_date=2025-01-01",
        "price_date=2025-01-02",
    ]


@pytest.mark.parametrize("copies", [2, 200_000])
def test_compaction_shuffles_rows_once_and_drops_most_duplicates_before_shuffle(
    spark, tmp_path, shuffled_rows, copies
):
    distinct_rows = [price_row("a", at(minutes=n), 1.0 + n) for n in range(2_000)]
    duplicates_df = (
        spark.range(copies).crossJoin(raw_prices(spark, distinct_rows[:1])).drop("id")
    )
    raw_df = raw_prices(spark, distinct_rows).unionByName(duplicates_df)
    assert (
        2_000
        <= shuffled_rows(lambda: compact_raw_prices(raw_df, f"{tmp_path}/copy"))
        < 3_000
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/copy").drop("price_date"),
        raw_prices(spark, distinct_rows),
    )


def test_compaction_raises_when_output_would_overwrite_input(spark, tmp_path):
    compacted_df = compact_raw_prices(
        raw_prices(spark, [price_row("a", at(), 1.0)]), f"{tmp_path}/copy"
    )
    with pytest.raises(ValueError, match="input"):
        compact_raw_prices(compacted_df, f"{tmp_path}/copy")
    assert compacted_df.count() == 1


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.create_scratch_dir(spark, "test").startswith(checkpoint_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(fake_spark, "test")
