"""Distributed row numbers and running sums for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.scratch import materialize


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``n_rows``, the group size.

    For every column ``x`` in ``sum_cols``, also add the inclusive running sum ``running_x`` and the group
    total ``total_x``. ``order_by`` must not produce ties, and group keys must not be null.

    Rows are range-partitioned into roughly equal partitions regardless of group size, then materialized so
    that a retried task sees the same boundaries. Each partition is numbered independently and then offset
    by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    measures = {"_rows": F.lit(1), **{name: F.col(name) for name in sum_cols}}

    # A group has one row per range partition, so this window is bounded by the number of shuffle partitions.
    offset_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_ranges = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            *keys,
            "_range",
            *[
                F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ],
            *[F.sum(name).over(all_ranges).alias(f"total_{name}") for name in measures],
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"running_{name}": F.col(f"_before_{name}") + F.sum(expr).over(running_window)
        for name, expr in measures.items()
    }
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(running_sums)
        .drop("_range", *[f"_before_{name}" for name in measures])
        .withColumnsRenamed({"running__rows": "row_no", "total__rows": "n_rows"})
    )
