import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, day, collect_sorted_rows
from tickloom.operators import checks
from tickloom.schemas import DATE, DOUBLE, STRING, build_schema
from tickloom.session import create_small_dataframe


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        ("a", 1.0),
        ("a", 0.0),
        ("b", NAN),
        ("c", INF),
        (None, None),
        (None, None),
        ("", -2.0),
    ]
    return create_small_dataframe(
        spark, rows, build_schema(coin_id=STRING, value=DOUBLE)
    )


def test_not_null_check_reports_each_null_by_column(table):
    violations = collect_sorted_rows(
        checks.check_not_null(table, "coin_id", "value"), "column_name"
    )
    assert violations == [("coin_id",)] * 2 + [("value",)] * 2


def test_null_and_nan_pass_value_checks(table):
    assert collect_sorted_rows(checks.check_positive(table, "value"), "bad_value") == [
        (-2.0,),
        (0.0,),
    ]
    assert collect_sorted_rows(checks.check_range(table, "value", 0, 1), "value") == [
        (-2.0,),
        (INF,),
    ]


def test_expression_check_fails_only_where_predicate_is_false(table):
    assert collect_sorted_rows(checks.check_expression(table, "value >= 0")) == [
        ("", -2.0)
    ]
    assert collect_sorted_rows(
        checks.check_expression(table, F.col("coin_id") != "c")
    ) == [("c", INF)]


def test_duplicate_nulls_pass_unique_check_but_fail_unique_combination_check(table):
    assert collect_sorted_rows(checks.check_unique(table, "coin_id")) == [("a", 2)]
    assert collect_sorted_rows(
        checks.check_unique_combination(table, "coin_id", "value")
    ) == [(None, None, 2)]


def test_unique_key_check_along_dates_counts_duplicate_keys_exactly(spark):
    rng = random.Random(0)
    dates = [None, date(1969, 12, 31), date(1970, 1, 1), *map(day, range(70))]
    keys = [(rng.choice(["a", "b", None]), rng.choice(dates)) for _ in range(300)] + [
        ("a", None)
    ] * 2
    suite = checks.CheckSuite(
        unique_key=("coin_id", "price_date"), runs_along="price_date"
    )
    counts = suite.measure(
        create_small_dataframe(
            spark, keys, build_schema(coin_id=STRING, price_date=DATE)
        )
    ).first()
    assert (counts.n_rows, counts.unique_key) == (
        302,
        sum(occurrences > 1 for occurrences in Counter(keys).values()),
    )


def test_unique_key_check_on_consecutive_dates_shuffles_few_rows(spark, shuffled_rows):
    keys_df = create_small_dataframe(
        spark,
        [("a", day(n)) for n in range(5_000)],
        build_schema(coin_id=STRING, price_date=DATE),
    )
    suite = checks.CheckSuite(
        unique_key=("coin_id", "price_date"), runs_along="price_date"
    )
    counts = []
    assert (
        0
        < shuffled_rows(
            lambda: counts.extend(suite.measure(keys_df.coalesce(2)).first())
        )
        < 50
    )
    assert counts == [1, 5_000, 0]
