"""Data quality checks.

The ``check_*`` functions return the failing rows; an empty result means the check passed. A
:class:`CheckSuite` only counts violations, and evaluates all checks of a table in one pass. Null and
NaN pass every check that does not explicitly test for them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import create_small_dataframe

UNIQUE_KEY = "unique_key"

_DAYS_PER_MASK = 64
_MASKS_PER_GROUP = 4


def is_null(column: str) -> Column:
    return F.col(column).isNull()


def is_not_positive(column: str) -> Column:
    return F.col(column) <= 0


def is_outside(column: str, low: float, high: float) -> Column:
    return (F.col(column) < low) | ((F.col(column) > high) & ~F.isnan(column))


def is_below(column: str, other: str) -> Column:
    return (F.col(column) < F.col(other)) & ~F.isnan(other)


def _any_column_violates(
    columns: Sequence[str], predicate: Callable[[str], Column]
) -> Column:
    """Combine the per-column predicates with a plain OR, which is pushed down to the scan to skip valid rows."""
    return reduce(or_, map(predicate, columns))


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per null value in the given columns, identified by ``column_name``."""
    null_columns = F.array(*[F.when(is_null(name), F.lit(name)) for name in columns])
    return df.filter(_any_column_violates(columns, is_null)).withColumn(
        "column_name", F.explode(F.array_compact(null_columns))
    )


def check_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per zero or negative value in the given columns, with ``column_name`` and ``bad_value``."""
    violations = [
        F.when(
            is_not_positive(name),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_value")),
        )
        for name in columns
    ]
    return df.filter(_any_column_violates(columns, is_not_positive)).select(
        "*", F.inline(F.array_compact(F.array(*violations)))
    )


def check_unique_combination(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate value combinations with their count in ``n_rows``. Nulls are treated as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their count in ``n_rows``."""
    return check_unique_combination(df.filter(~is_null(column)), column)


def check_expression(df: DataFrame, condition: Column | str) -> DataFrame:
    """Return the rows for which ``condition``, a Column or SQL expression, is false."""
    return df.filter(~(F.expr(condition) if isinstance(condition, str) else condition))


def check_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return the rows whose value is outside the inclusive range."""
    return df.filter(is_outside(column, low, high))


@dataclass(frozen=True)
class CheckSuite:
    """Data quality checks for one table: named violation predicates and an optional unique key."""

    violations: Mapping[str, Column] = field(default_factory=dict)
    unique_key: Sequence[str] = ()
    coin_columns: Sequence[str] = ("coin_id",)

    runs_along: str | None = None
    """A date column of the key, set when rows that differ only in that date are co-located. Does not affect results.

    Nearby dates are then aggregated into bitmasks in a single row, so far fewer rows are shuffled. The suite
    is evaluated eagerly in this mode, and needs a second pass only if there are duplicate keys.
    """

    @property
    def names(self) -> list[str]:
        return (
            [*self.violations, UNIQUE_KEY] if self.unique_key else list(self.violations)
        )

    def measure(self, df: DataFrame) -> DataFrame:
        """Return a single row with ``n_rows``, ``n_coins`` and one violation count column per check."""

        def aggregate_totals(counts_df: DataFrame) -> DataFrame:
            # A row with two coin columns explodes into two rows, so sum only the first to avoid double counting.
            exploded_df = counts_df.select(
                "*", F.posexplode(F.array(*self.coin_columns)).alias("_side", "_coin")
            )
            return exploded_df.agg(
                F.count_distinct("_coin").alias("n_coins"),
                *self._totals(F.col("_side") == 0),
            )

        return self._count(df, aggregate_totals)

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per check with ``check_name``, ``n_violations`` and ``passed``."""
        return self.as_report(
            self._count(df, lambda counts_df: counts_df.agg(*self._totals(F.lit(True))))
        )

    def as_report(self, totals_df: DataFrame) -> DataFrame:
        counts_df = totals_df.unpivot([], self.names, "check_name", "n_violations")
        return counts_df.withColumn("passed", F.col("n_violations") == 0)

    def marks(self, is_counted: Column | bool = True) -> Column:
        """Return a struct of each row's contribution to every count, so checks can run inside another aggregation.

        A duplicate key is one violation, split evenly across its rows. This needs no shuffle if the data is
        already partitioned by key.
        """
        increments = {
            "n_rows": F.lit(1),
            **{
                name: violation.cast("int")
                for name, violation in self.violations.items()
            },
        }
        if self.unique_key:
            key_count = F.count_if(F.lit(is_counted)).over(
                Window.partitionBy(*self.unique_key)
            )
            increments[UNIQUE_KEY] = F.when(key_count > 1, 1 / key_count)
        return F.struct(
            *[
                F.when(F.lit(is_counted), increment).alias(name)
                for name, increment in increments.items()
            ]
        )

    def marks_of_key(self) -> Column:
        """Return an aggregate expression equal to the sum of :meth:`marks` for rows grouped by the unique key."""
        violation_counts = [
            F.count_if(violation).alias(name)
            for name, violation in self.violations.items()
        ]
        return F.struct(
            F.count("*").alias("n_rows"),
            *violation_counts,
            (F.count("*") > 1).cast("int").alias(UNIQUE_KEY),
        )

    def add_up(self, counts_col: str) -> Column:
        """Return an aggregate expression that sums each field of a :meth:`marks` struct column."""
        return F.struct(
            *[
                F.sum(F.col(counts_col)[name]).alias(name)
                for name in ("n_rows", *self.names)
            ]
        ).alias(counts_col)

    def measure_marks(self, df: DataFrame, counts_col: str) -> DataFrame:
        """Compute the result of :meth:`measure` from :meth:`marks` pre-aggregated per coin or at a finer grain."""
        sums = {
            name: F.zeroifnull(F.sum(F.col(counts_col)[name]))
            for name in ("n_rows", *self.names)
        }
        totals = [
            F.round(total).cast("long").alias(name) for name, total in sums.items()
        ]
        return df.agg(F.count_distinct(*self.coin_columns).alias("n_coins"), *totals)

    def _count(
        self, df: DataFrame, aggregate_totals: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate_totals`` to the per-key counts. Each duplicate key counts as a single violation."""
        keys = list(dict.fromkeys([*self.unique_key, *self.coin_columns]))
        if self.runs_along:
            fast_path_df = aggregate_totals(
                self._tally_spans(
                    df, [name for name in keys if name != self.runs_along]
                )
            )
            if not (counts := fast_path_df.first())[UNIQUE_KEY]:
                return create_small_dataframe(
                    df.sparkSession, [counts], fast_path_df.schema
                )
        return aggregate_totals(self._tally(df, keys, F.lit(1)))

    def _tally_spans(self, df: DataFrame, other_keys: Sequence[str]) -> DataFrame:
        """Compute counts per date bucket. More rows than distinct dates means at least one duplicate key."""
        day = F.unix_date(self.runs_along)
        bucket_days = _DAYS_PER_MASK * _MASKS_PER_GROUP
        offset = F.pmod(F.zeroifnull(day), F.lit(bucket_days))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), offset % _DAYS_PER_MASK
        )
        masks = [
            F.when(F.floor(offset / _DAYS_PER_MASK) == n, bit).otherwise(0)
            for n in range(_MASKS_PER_GROUP)
        ]
        return self._tally(
            df,
            [*other_keys, F.floor(day / bucket_days)],
            sum(F.bit_count(F.bit_or(mask)) for mask in masks),
        )

    def _tally(
        self, df: DataFrame, group_cols: Sequence[Column | str], n_distinct_keys: Column
    ) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.count("*").alias("n_rows"),
            (F.count("*") > n_distinct_keys).cast("long").alias(UNIQUE_KEY),
            *[
                F.count_if(violation).alias(name)
                for name, violation in self.violations.items()
            ],
        )

    def _totals(self, is_counted: Column) -> list[Column]:
        return [
            F.coalesce(F.sum(F.when(is_counted, F.col(name))), F.lit(0)).alias(name)
            for name in ("n_rows", *self.names)
        ]
