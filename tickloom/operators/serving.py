"""Dashboard queries over the marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import integer_divide
from tickloom.functions.time import DAY_MS, elapsed_ms, time_bucket
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.keyed import max_row_per_key, union_batches
from tickloom.operators.metrics import coin_date_window, complete_days
from tickloom.operators.ranking import with_row_numbers
from tickloom.session import get_task_count
from tickloom.sources.scratch import materialize

CHART_COLUMNS = 200

_CELLS_PER_STRIP = 1_024


def coverage_summary(fact: DataFrame) -> DataFrame:
    """Return a single row with the latest date and the coin and candle counts, including partial days."""
    return fact.agg(
        F.max("price_date").alias("data_through"),
        F.count_distinct("coin_id").alias("n_coins"),
        F.count("*").alias("n_candles"),
    )


def mart_row_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each mart."""
    return union_batches(
        *[
            df.agg(F.lit(name).alias("mart"), F.count("*").alias("n_rows"))
            for name, df in marts.items()
        ]
    )


def tracked_coins(fact: DataFrame, preferred_coin: str) -> DataFrame:
    """List coins with candles, numbered by ID. The default is ``preferred_coin`` if present, otherwise the first."""
    is_preferred = F.col("coin_id") == preferred_coin
    coins = (
        fact.select("coin_id")
        .distinct()
        .withColumn("preferred", is_preferred.cast("int"))
    )
    is_fallback = (F.col("total_preferred") == 0) & (F.col("row_no") == 1)
    return with_row_numbers(coins, [], ["coin_id"], ["preferred"]).select(
        "coin_id", "row_no", (is_preferred | is_fallback).alias("is_default")
    )


def default_coin(fact: DataFrame, preferred_coin: str) -> str | None:
    """Return the coin that :func:`tracked_coins` marks as the default, or None if there are no candles."""
    first_row = (
        fact.select("coin_id")
        .orderBy(F.col("coin_id") != preferred_coin, "coin_id")
        .first()
    )
    return first_row.coin_id if first_row else None


def _select_series(
    days: DataFrame, coin: str | None, value_cols: Sequence[str]
) -> DataFrame:
    filtered = days if coin is None else days.filter(F.col("coin_id") == coin)
    return filtered.select(*CANDLE_KEY, *value_cols).orderBy(*CANDLE_KEY)


def metric_series(metrics: DataFrame, coin: str | None = None) -> DataFrame:
    """Return moving averages, volatility and drawdown in date order for ``coin``, or for all coins if None."""
    metric_cols = (
        "ma_7d",
        "ma_30d",
        "volatility_7d_ann",
        "volatility_30d_ann",
        "drawdown_from_peak",
    )
    return _select_series(metrics, coin, metric_cols)


def candle_series(fact: DataFrame, coin: str | None = None) -> DataFrame:
    """Return complete candles in date order for ``coin``, or for all coins if None."""
    ohlc_cols = ("open_usd", "high_usd", "low_usd", "close_usd")
    return _select_series(complete_days(fact), coin, ohlc_cols)


def coin_view(fact: DataFrame, metrics: DataFrame, coin: str | None) -> DataFrame:
    """Join candles and metrics for a coin's charts, with one numbered row per complete day."""
    joined = candle_series(fact, coin).join(
        metric_series(metrics, coin), list(CANDLE_KEY)
    )
    row_no = F.row_number().over(coin_date_window()).cast("long")
    return joined.select(
        *CANDLE_KEY, row_no.alias("row_no"), *joined.drop(*CANDLE_KEY).columns
    )


def latest_kpis(metrics: DataFrame) -> DataFrame:
    """Return the KPIs for each coin's latest complete day, even if it is stale."""
    kpi_cols = (
        "close_usd",
        "daily_return",
        "volatility_30d_ann",
        "drawdown_from_peak",
        "volume_usd",
    )
    return max_row_per_key(
        metrics.select(*CANDLE_KEY, *kpi_cols), ["coin_id"], ["price_date"]
    )


def latest_correlations(correlations: DataFrame) -> DataFrame:
    """Filter a materialized correlations mart to its latest date. Pairs with no row on that date are dropped."""
    return correlations.filter(
        F.col("price_date") == correlations.agg(F.max("price_date")).scalar()
    )


def mirror_pairs(correlations: DataFrame) -> DataFrame:
    """Return each pair in both directions as ``(a, b, corr_30d)``."""
    base = F.col("base_coin_id")
    quote = F.col("quote_coin_id")
    directions = F.array(
        F.struct(base.alias("a"), quote.alias("b")),
        F.struct(quote.alias("a"), base.alias("b")),
    )
    return correlations.select(F.inline(directions), "corr_30d")


def correlation_matrix(mirrored_pairs: DataFrame) -> DataFrame:
    """Return one row per cell of the correlation matrix, with nulls on the diagonal and for missing pairs.

    Values are collected into fixed-length strips so that no row or task holds an entire matrix row, and empty
    cells are generated only when a strip is exploded. The coin list is broadcast, since its size is only the
    square root of the cell count.
    """
    coins = materialize(
        with_row_numbers(mirrored_pairs.select("a").distinct(), [], ["a"])
    )
    column_lookup = F.broadcast(
        coins.select(F.col("a").alias("b"), F.col("row_no").alias("column_index"))
    )
    strip_start = F.col("column_index") - (F.col("column_index") - 1) % _CELLS_PER_STRIP
    strip_values = (
        mirrored_pairs.join(column_lookup, "b")
        .groupBy("a", strip_start.alias("strip"))
        .agg(F.collect_list(F.struct("column_index", "corr_30d")).alias("known"))
    )
    strips = (
        coins.withColumn(
            "strip", F.explode(F.sequence(F.lit(1), "n_rows", F.lit(_CELLS_PER_STRIP)))
        )
        .repartition(get_task_count(mirrored_pairs.sparkSession), "a", "strip")
        .join(strip_values.hint("merge"), ["a", "strip"], "left")
        .withColumn("known", F.coalesce("known", F.array()))
    )
    strip_indices = F.sequence(
        "strip", F.least(F.col("strip") + (_CELLS_PER_STRIP - 1), "n_rows")
    )
    # arrays_zip pads the shorter array with nulls, so put the indices that have no value last.
    column_indices = F.concat(
        "known.column_index", F.array_except(strip_indices, "known.column_index")
    )
    cells = F.arrays_zip(
        column_indices.alias("column_index"), F.col("known.corr_30d").alias("corr_30d")
    )
    return (
        strips.select("a", F.col("row_no").alias("row_index"), F.inline(cells))
        .join(column_lookup, "column_index", "left")
        .select("a", "b", "row_index", "column_index", "corr_30d")
    )


def correlation_grid(mirrored_pairs: DataFrame, coins: Sequence[str]) -> DataFrame:
    """Pivot the correlations of a small set of coins into a wide matrix for plotting, with one column per coin."""
    subset = mirrored_pairs.filter(F.col("a").isin(*coins) & F.col("b").isin(*coins))
    return (
        subset.groupBy(F.col("a").alias("coin_id"))
        .pivot("b", list(coins))
        .agg(F.max("corr_30d"))
        .orderBy("coin_id")
    )


def downsample_chart(prices: DataFrame, columns: int = CHART_COLUMNS) -> DataFrame:
    """Downsample each coin to its first, last, min and max points in each of ``columns`` equal time buckets.

    This is M4 aggregation: a line chart of that width looks the same as one drawn from all points.
    """
    # Join each coin's time bounds back on coin and week, which spreads a hot key across many tasks.
    points = prices.withColumn("week", time_bucket("price_at", 7 * DAY_MS))
    per_coin = Window.partitionBy("coin_id")
    bounds = points.groupBy("coin_id", "week").agg(
        F.min(F.min("price_at")).over(per_coin).alias("first_at"),
        F.max(F.max("price_at")).over(per_coin).alias("last_at"),
    )
    bucket = integer_divide(
        columns * elapsed_ms("first_at", "price_at"),
        elapsed_ms("first_at", "last_at") + 1,
    )

    def earliest_min_by(key: Column) -> Column:
        return F.min(F.struct(key.alias("key"), "price_at", "price_usd")).dropFields(
            "key"
        )

    point = F.struct("price_at", "price_usd")
    price = F.col("price_usd")
    m4_points = F.array(
        F.min(point), F.max(point), earliest_min_by(price), earliest_min_by(-price)
    )
    # A shuffle hash join co-locates adjacent points, so downsampling needs only one sort. A sort-merge join would add
    # a second, and a broadcast join would run the sort in the task that still holds the deduplication's sort.
    return (
        points.join(bounds.hint("shuffle_hash"), ["coin_id", "week"])
        .groupBy("coin_id", bucket.cast("int").alias("bucket"))
        .agg(F.array_distinct(m4_points).alias("kept"))
        .select("coin_id", "bucket", F.inline("kept"))
        .select("coin_id", "price_at", "bucket", "price_usd")
    )
