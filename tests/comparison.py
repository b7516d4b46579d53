"""Helpers for order-independent table comparison with floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_prices",
    "raw_coins",
    "chart_payloads",
    "market_payloads",
    "coin_universe",
    "coin_watermarks",
)

# Cancellation can bring these columns arbitrarily close to 0. Others use relative tolerance only, as prices can be tiny.
_ABSOLUTE_TOLERANCE_PATTERNS = (
    "corr",
    "return",
    "beta",
    "vol_",
    "volatility",
    "change",
    "momentum",
    "dispersion",
    "spread",
    "shortfall",
    "latest_z",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(connection.sql(sql))


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.string()
            if data_type in (pa.large_string(), pa.string_view())
            else data_type
        )

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that the rows match, including duplicates."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            atol = (
                1e-11
                if any(
                    pattern in field.name for pattern in _ABSOLUTE_TOLERANCE_PATTERNS
                )
                else 0.0
            )
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{field.name} differs in {len(mismatch_indices)} rows, such as {actual.take(mismatch_indices[:1]).to_pylist()}"
            f" instead of {expected.take(mismatch_indices[:1]).to_pylist()}"
        )
