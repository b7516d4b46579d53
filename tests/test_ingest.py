"""All responses in this module, including the malformed ones, are synthetic test data."""

import json

import pytest

from tests.builders import (
    at,
    make_watermarks_df,
    to_epoch_ms,
    raw_prices,
    collect_sorted_rows,
)
from tickloom.functions.time import timestamp_to_epoch_seconds
from tickloom.plans.lake import Lake


def response(coin, run_at, *timestamps, usd=1.0):
    return (
        coin,
        json.dumps(
            {"prices": [[to_epoch_ms(timestamp), usd] for timestamp in timestamps]}
        ),
        run_at.isoformat(),
    )


def second(timestamp):
    return to_epoch_ms(timestamp) // 1000


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def test_watermarks_start_empty_and_persist_after_write(spark, lake):
    assert collect_sorted_rows(lake.watermarks.read()) == []
    lake.watermarks.rebuild(make_watermarks_df(spark, a=1_234_567_890))
    assert collect_sorted_rows(Lake(spark, lake.root).watermarks.read()) == [
        ("a", 1_234_567_890)
    ]


@pytest.mark.parametrize("stamp", ["2025-01-01T00:00:00", "2025-01-01T00:00:00+02:00"])
def test_rejects_non_utc_timestamp(stamp):
    with pytest.raises(ValueError, match="offset"):
        timestamp_to_epoch_seconds(stamp)
