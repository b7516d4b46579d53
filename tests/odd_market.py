"""A small market dataset covering many edge cases. All coins, prices and malformed responses are synthetic."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import INF, NAN, at, to_epoch_ms, price_row, snapshot_row
from tickloom import schemas

NUM_DAYS = 42
LEADER_COIN = "velquorin"
HOURLY_COINS = (
    LEADER_COIN,
    "Velquorin",
    "velquorin ",
    "9lives",
    "zeta",
    "ｚeta",
    "\U0001f71beta",
)
HOUR_MS = 3_600_000


def run_timestamp_for_day(day_number: int):
    """Return the timestamp of the run that ingests the given day.

    Every fifth run is late enough that its snapshot can fall on the next date.
    """
    if day_number % 5 == 0:
        return at(day_number + 1, hours=23, minutes=55)
    return at(day_number + 1, hours=6, microseconds=250_000 * (day_number % 3))


def price_rows(rng: random.Random) -> list[tuple]:
    rows = []
    shocks = [rng.gauss(0, 0.012) for _ in range(NUM_DAYS * 24)]
    for coin_index, coin in enumerate(HOURLY_COINS):
        price_level = 10.0 ** (4 - 2 * coin_index)
        for hour, shock in enumerate(shocks):
            price_level *= math.exp(
                shock * (-1 if coin == "9lives" else 1)
                + rng.gauss(0, 0.002 * (coin_index + 1))
            )
            day_number = hour // 24
            points_in_day = (
                {0: 0, 1: 19, 2: 20}.get((day_number + 3 * coin_index) % 17, 24)
                if day_number < NUM_DAYS - 2
                else 24
            )
            if hour % 24 < points_in_day:
                market_cap = rng.choice(
                    [price_level * 1e6] * 8 + [None, NAN, 0.0, price_level * 2e6]
                )
                volume = rng.choice([rng.uniform(1, 9)] * 8 + [None, INF, -1.0])
                price_usd = price_level * (
                    rng.choice([3.0, 0.2])
                    if rng.random() < 0.004 and 0 < hour % 24 < 18
                    else 1
                )
                rows.append(
                    price_row(
                        coin,
                        at(hours=hour, minutes=7 * (coin_index % 2)),
                        price_usd,
                        market_cap,
                        volume,
                        run_timestamp_for_day(day_number),
                    )
                )

    for day_number in range(NUM_DAYS):
        rows += [
            price_row(
                "pegged",
                at(day_number, hours=hour),
                1.0,
                5e8,
                None,
                run_timestamp_for_day(day_number),
            )
            for hour in range(24)
        ]
        rows += [
            price_row(
                "newcomer",
                at(day_number, hours=hour),
                2.0 + day_number % 3,
                5e8,
                1.0,
                run_timestamp_for_day(NUM_DAYS - 3),
            )
            for hour in range(20)
        ]
        rows += [
            price_row(
                "sticky",
                at(day_number, hours=h),
                rng.choice([1.0] * 6 + [1.5]),
                loaded=run_timestamp_for_day(day_number),
            )
            for h in (1, 5, 6, 23)
        ]
    rows += [
        price_row(
            "dense",
            at(20, seconds=second),
            rng.choice([4.0] * 5 + [4.5]),
            loaded=run_timestamp_for_day(20),
        )
        for second in range(0, 86_400, 300)
    ]
    rows.append(
        price_row(
            LEADER_COIN,
            at(NUM_DAYS, milliseconds=-1),
            12_345.0,
            loaded=run_timestamp_for_day(NUM_DAYS - 1),
        )
    )

    # Boundary cases: gaps exactly at, and 1 ms over, each duration threshold used by a rule.
    elapsed_ms = 0
    for step, hours in enumerate([1, 2, 6, 24, 48, 72] * 2):
        elapsed_ms += hours * HOUR_MS + step // 6
        rows.append(
            price_row(
                "edges",
                at(milliseconds=elapsed_ms),
                1.0 + step % 2,
                loaded=run_timestamp_for_day(15),
            )
        )
    rows += [
        price_row("lonely", at(3, minutes=30), 7.0, loaded=run_timestamp_for_day(3)),
        price_row("broken", at(3), NAN, loaded=run_timestamp_for_day(3)),
    ]

    for coin, ts_ms, price_usd, market_cap, volume, loaded_at in rng.sample(rows, 400):
        reloaded_at = run_timestamp_for_day(
            min(
                NUM_DAYS - 1,
                (ts_ms - to_epoch_ms(at())) // (24 * HOUR_MS)
                + rng.choice([1, 2, 4, 30]),
            )
        ).isoformat()
        revised_price = rng.choice(
            [
                price_usd,
                price_usd,
                price_usd * 1.01,
                price_usd * 0.98,
                None,
                NAN,
                INF,
                -INF,
                0.0,
                -price_usd,
            ]
        )
        rows.append(
            (
                coin,
                ts_ms,
                revised_price,
                rng.choice([market_cap, None]),
                volume,
                rng.choice([loaded_at, reloaded_at]),
            )
        )

    # Add correlated coins: "double" is an exact multiple of "zeta", and "follower" tracks both closely.
    for _, ts_ms, price_usd, *rest in [
        row for row in rows if row[0] == "zeta" and row[2] is not None
    ]:
        rows += [
            ("double", ts_ms, 2 * price_usd, *rest),
            ("follower", ts_ms, price_usd * rng.uniform(0.99, 1.01), *rest),
        ]
    return rows + [rows[0]] * 500


def snapshot_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for day_number in range(2, NUM_DAYS):
        for coin in rng.sample([*HOURLY_COINS[:5], "pegged", "unpriced", None], 6) + [
            LEADER_COIN
        ]:
            delay = timedelta(seconds=rng.choice([60, 0, 600, 600.000001, -1]))
            rows.append(
                snapshot_row(
                    coin,
                    run_timestamp_for_day(day_number) + delay,
                    symbol=rng.choice(["vqr"] * 6 + ["VQR", " vqr", "", "жé", None]),
                    name=rng.choice(["Name"] * 8 + ["Renamed", None]),
                    rank=rng.choice([1, 2, 3, 0, None, 2**40]),
                    circulating=rng.choice([1e6] * 5 + [0.0, 1e9, None, NAN]),
                    total=rng.choice([1e6] * 8 + [None, INF]),
                    ath=rng.choice([100.0, 0.0, None]),
                    ath_date=rng.choice(
                        [
                            "2024-11-08T04:00:00.000Z",
                            "2024-11-08T04:00:00+02:00",
                            "",
                            "soon",
                            None,
                        ]
                    ),
                )
            )
    return rows + rng.sample(rows, 30)


def chart_rows(rng: random.Random) -> list[tuple]:
    malformed_bodies = [
        None,
        "",
        "<html></html>",
        '{"error":"unknown id"}',
        '{"prices":[[1,2]',
        '{"prices":"none"}',
        '{"prices":[[1]]}',
        "[]",
    ]
    rows = []
    for run_at in (
        at(NUM_DAYS + 1, hours=6),
        at(NUM_DAYS + 1, hours=6, minutes=30),
        at(NUM_DAYS + 2, hours=6, microseconds=5),
    ):
        for coin in (*HOURLY_COINS[:5], "fresh", "stale", "untracked"):
            timestamps_ms = [
                to_epoch_ms(run_at) - hours * HOUR_MS
                for hours in (*range(-1, 40), 2160, 2161)
            ]
            payload = {
                name: [
                    [
                        rng.choice([t, float(t)]),
                        rng.choice([rng.uniform(1, 2)] * 6 + [None, 0, -1]),
                    ]
                    for t in rng.choices(timestamps_ms, k=60)
                ]
                for name in rng.sample(
                    ["prices", "prices", "market_caps", "total_volumes"], 3
                )
            }
            rows += [
                (
                    coin,
                    json.dumps(payload, indent=rng.choice([None, 1])),
                    run_at.isoformat(),
                )
            ] * rng.choice([1, 1, 2])
        rows += [(LEADER_COIN, body, run_at.isoformat()) for body in malformed_bodies]
    return rows


def market_rows() -> list[tuple]:
    entries = [
        {
            "id": LEADER_COIN,
            "symbol": "vqr",
            "name": "Vél",
            "market_cap_rank": 1.0,
            "circulating_supply": 5,
            "extra": {"id": "x"},
        },
        {
            "id": "fresh",
            "symbol": "new",
            "market_cap_rank": 2.5,
            "total_supply": "many",
            "ath": 1e-9,
        },
        {"id": "untracked", "symbol": 7, "name": True, "ath": [1]},
        {"id": None},
    ]
    bodies = [
        json.dumps(entries),
        json.dumps(entries),
        "[]",
        None,
        "",
        '{"error":"slow down"}',
        '[{"id":"cut',
        "[1]",
    ]
    return [
        (at(NUM_DAYS + day_offset, hours=6, minutes=1).isoformat(), body)
        for day_offset in (1, 2)
        for body in bodies
    ]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    end_epoch_seconds = to_epoch_ms(at(NUM_DAYS)) // 1000
    return {
        "raw_prices": price_rows(rng),
        "raw_coins": snapshot_rows(rng),
        "chart_payloads": chart_rows(rng),
        "market_payloads": market_rows(),
        "coin_universe": [
            (coin,) for coin in (*HOURLY_COINS, LEADER_COIN, "fresh", "stale", "never")
        ],
        "coin_watermarks": [
            (LEADER_COIN, end_epoch_seconds - 1),
            ("Velquorin", 0),
            ("9lives", end_epoch_seconds + 10**6),
            ("zeta", end_epoch_seconds - 10**5),
            ("stale", 5),
            ("gone", 9),
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = getattr(schemas, name.upper())
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
