"""Skew-resistant window operations and as-of joins that avoid processing a whole coin in one task.

Price points are partitioned into time slices, each covering one coin for a few hours. Staged points are
unique per millisecond, so slice size is bounded even for a hot key. Dependencies across slice boundaries
are resolved in a second pass that reads only a few rows per slice, so its size is bounded by the date range.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.time import HOUR_MS, time_bucket
from tickloom.operators.keyed import union_with_missing_columns

SLICE_MS = 6 * HOUR_MS


def with_slice(points: DataFrame, time_column: str = "price_at") -> DataFrame:
    return points.withColumn("_slice", time_bucket(time_column, SLICE_MS))


def slice_window() -> WindowSpec:
    return Window.partitionBy("coin_id", "_slice").orderBy("price_at")


def with_cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_window_columns(
    points: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int,
    after: int,
    where: Column | None = None,
) -> DataFrame:
    """Add window columns as if the window were partitioned by coin and ordered by time.

    ``build_columns`` takes a window and returns the columns, which may read up to ``before`` preceding and
    ``after`` following rows. ``where`` filters the result. A selective predicate is cheaper here than applied
    afterwards: matching rows go through the second pass with the boundary rows, so the slices are scanned
    and sorted once instead of twice.
    """
    per_slice = slice_window()
    per_coin = Window.partitionBy("coin_id").orderBy("price_at")

    def is_near_boundary(n_lag: int, n_lead: int) -> Column:
        return (
            F.lag("price_at", n_lag).over(per_slice).isNull()
            | F.lead("price_at", n_lead).over(per_slice).isNull()
        )

    # _cut_off marks rows whose frame extends beyond their slice; _visible marks rows that such a frame may include.
    flagged = with_slice(points).withColumns(
        {
            "_cut_off": is_near_boundary(before, after),
            "_visible": is_near_boundary(before + after, before + after),
        }
    )
    first_pass = flagged.withColumns(build_columns(per_slice))
    if where is None:
        boundary_rows = (
            flagged.filter("_visible")
            .withColumns(build_columns(per_coin))
            .filter("_cut_off")
        )
        result = first_pass.filter(~F.col("_cut_off")).unionByName(boundary_rows)
    else:
        # Interior rows are already correct. They stay partitioned by slice to avoid skew when many rows match.
        window = Window.partitionBy(
            "coin_id", F.when(~F.col("_visible"), F.col("_slice"))
        ).orderBy("price_at")
        corrected_cols = {
            name: F.when(F.col("_cut_off"), expr).otherwise(F.col(name))
            for name, expr in build_columns(window).items()
        }
        result = (
            first_pass.filter(F.col("_visible") | where)
            .withColumns(corrected_cols)
            .filter(where)
        )
    return result.drop("_slice", "_cut_off", "_visible")


def with_previous_point(points: DataFrame, where: Column | None = None) -> DataFrame:
    """Add ``previous_at`` and ``previous_usd`` from the coin's previous point, or nulls for its first point.

    ``where`` filters the result, as in :func:`with_window_columns`.
    """

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_at": F.lag("price_at").over(window),
            "previous_usd": F.lag("price_usd").over(window),
        }

    return with_window_columns(
        points.select("coin_id", "price_at", "price_usd"),
        build_lags,
        before=1,
        after=0,
        where=where,
    )


def asof_join(
    left: DataFrame, right: DataFrame, keys: list[str], left_on: str, right_on: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The lookback is unbounded, and unmatched rows get nulls. ``right`` must be unique per key and timestamp,
    and must share no columns with ``left`` other than the join keys.
    """
    right_cols = [
        right_on,
        *[name for name in right.columns if name not in (*keys, right_on)],
    ]
    left_rows = with_slice(left, left_on).withColumns(
        {"_at": F.col(left_on), "_asks": F.lit(True)}
    )
    right_rows = with_slice(right, right_on).select(
        *keys,
        "_slice",
        F.col(right_on).alias("_at"),
        F.struct(*right_cols).alias("_match")
    )

    # Seed each slice with the latest right row from earlier slices. The seed's timestamp is null, so it sorts first.
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        union_with_missing_columns(
            right_rows.drop("_at"), left_rows.select(*keys, "_slice").distinct()
        )
        .groupBy(*keys, "_slice")
        .agg(F.max("_match").alias("_match"))
        .withColumn("_match", F.last("_match", ignorenulls=True).over(preceding_slices))
        .filter(F.col("_match").isNotNull())
    )
    forward_fill_window = with_cumulative_frame(
        Window.partitionBy(*keys, "_slice").orderBy("_at", "_asks")
    )
    return (
        union_with_missing_columns(left_rows, right_rows, seed_rows)
        .withColumn(
            "_match", F.last("_match", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_asks")
        .select(*left.columns, "_match.*")
    )
