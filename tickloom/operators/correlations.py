"""Rolling correlation of daily log returns between coins.

A pair's window is its last 30 shared dates, regardless of gaps. The result has one row per pair and
date, so it is inherently quadratic. :func:`coin_correlations` generates those rows in the task that
outputs them, and shuffles only one packed series per coin and tile. The composable operators below
it produce the same rows, for callers who need other pairwise statistics. They accept either one row
per pair and date or, far more cheaply, one packed row per pair.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tickloom import schemas
from tickloom.functions.numeric import clamp
from tickloom.operators import tile_summaries
from tickloom.operators.metrics import coin_date_window, non_null_returns
from tickloom.operators.pairs import COINS_PER_BLOCK, replicate_across_tiles
from tickloom.operators.ranking import with_row_numbers
from tickloom.operators.series import pack_series
from tickloom.operators.tile_correlations import Pairs, Tile, with_correlations
from tickloom.schemas import PAIR_KEY
from tickloom.session import get_task_count
from tickloom.sources.scratch import materialize

WINDOW = 30
MIN_OBSERVATIONS = 15

_SMALLEST_BLOCK = 32
# Small enough for a write task to sort its rows by date without spilling.
_PAIR_DAYS_PER_TASK = 2_000_000
_PACKED_PAIRS = schemas.build_schema(
    base_coin_id=schemas.STRING,
    quote_coin_id=schemas.STRING,
    price_date=ArrayType(schemas.DATE),
    base_return=ArrayType(schemas.DOUBLE),
    quote_return=ArrayType(schemas.DOUBLE),
)


@dataclass(frozen=True)
class Tiles:
    """All pairs of a set of packed return series, partitioned into tiles of bounded size."""

    series: DataFrame
    rows: int
    min_obs: int
    block_coins: int
    min_tasks: int = 1

    @classmethod
    def of(
        cls,
        metrics_df: DataFrame,
        rows: int = WINDOW,
        min_obs: int = MIN_OBSERVATIONS,
        block_coins: int = COINS_PER_BLOCK,
    ) -> "Tiles":
        """Build tiles from the coins that have at least ``min_obs`` returns."""
        if not 2 <= min_obs <= rows:
            raise ValueError(
                "min_obs must be at least 2 and at most the window's length"
            )
        series_df = pack_series(
            non_null_returns(metrics_df), "daily_log_return"
        ).filter(F.size("price_date") >= min_obs)
        return cls(materialize(series_df), rows, min_obs, block_coins)

    def having(self, day: date | None) -> "Tiles":
        """Filter to the coins that have a return on ``day``."""
        return replace(
            self,
            series=self.series.filter(
                F.array_contains("price_date", F.lit(day).cast("date"))
            ),
        )

    def sized_for_history(self) -> "Tiles":
        """Return a copy with enough tiles and tasks to bound the rows per task when emitting the full history."""
        coins_per_day_df = (
            self.series.select(F.explode("price_date").alias("day"))
            .groupBy("day")
            .count()
        )
        n_pair_days = coins_per_day_df.agg(
            F.sum(F.col("count") * (F.col("count") - 1) / 2)
        ).first()[0]
        return replace(
            self, min_tasks=math.ceil((n_pair_days or 1) / _PAIR_DAYS_PER_TASK)
        )

    def apply(
        self,
        tile_fn: Callable[[Tile], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        rows, min_obs = self.rows, self.min_obs

        def process_tile(series: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from tile_fn(Tile(pa.concat_batches(list(series)), rows, min_obs))

        grouped_tiles = replicate_across_tiles(self.series, *self._layout).groupBy(
            "tile"
        )
        return grouped_tiles.applyInArrow(process_tile, schema)

    def newest_dates(self) -> DataFrame:
        """Return each coin's latest correlation date per tile as ``coin_id, newest``, without computing correlations."""
        dates_df = self.apply(
            lambda tile: [
                pa.record_batch({"coin_id": tile.ids, "newest": tile.newest_dates()})
            ],
            "coin_id string, newest date",
        )
        return dates_df.filter(F.col("newest").isNotNull())

    @cached_property
    def _layout(self) -> tuple[int, int]:
        return _plan_blocks_and_tasks(self.series, self.block_coins, self.min_tasks)


@dataclass(frozen=True)
class CurrentPairs:
    """The pairs on the latest date that has a correlation, computed and reduced within tasks and never stored."""

    tiles: Tiles
    day: date | None

    @classmethod
    def of(cls, tiles: Tiles) -> "CurrentPairs":
        """Find the latest correlation date and filter the tiles to it.

        The upper bound is the latest date on which two coins each have enough returns. Two such coins almost
        always have identical trailing dates, which confirms the bound. Otherwise, fall back to counting shared dates.
        """
        eligible_dates = F.posexplode(
            F.slice("price_date", tiles.min_obs, F.size("price_date"))
        ).alias("skipped", "day")
        eligible_df = tiles.series.select("price_date", eligible_dates)
        day = (
            eligible_df.groupBy("day")
            .count()
            .filter(F.col("count") > 1)
            .agg(F.max("day"))
            .first()[0]
        )
        trailing_dates = F.slice("price_date", F.col("skipped") + 1, tiles.min_obs)
        shared_windows_df = (
            eligible_df.filter(F.col("day") == F.lit(day))
            .groupBy(trailing_dates)
            .count()
            .filter(F.col("count") > 1)
        )
        if day and shared_windows_df.isEmpty():
            day = tiles.newest_dates().agg(F.max("newest")).first()[0]
        return cls(tiles.having(day), day)

    def reduce(
        self,
        summarize: Callable[[Tile, Pairs], pa.RecordBatch],
        schema: StructType | str = schemas.COIN_CORRELATIONS,
    ) -> DataFrame:
        day = self.day
        return self.tiles.apply(
            lambda tile: [summarize(tile, tile.on_date(day))], schema
        )

    def matrix(self) -> DataFrame:
        """Return the correlation matrix cells for all paired coins. Cells are generated in the output task."""
        coins_df = with_row_numbers(
            materialize(self.tiles.newest_dates().select("coin_id").distinct()),
            [],
            ["coin_id"],
        )
        numbered_df = materialize(
            self.tiles.series.join(coins_df.select("coin_id", "row_no"), "coin_id")
        )
        numbered_pairs = replace(self, tiles=replace(self.tiles, series=numbered_df))
        return numbered_pairs.reduce(
            tile_summaries.matrix_cells, tile_summaries.MATRIX_CELLS_SCHEMA
        )


def coin_correlations(
    metrics_df: DataFrame,
    rows: int = WINDOW,
    min_obs: int = MIN_OBSERVATIONS,
    block_coins: int = COINS_PER_BLOCK,
) -> DataFrame:
    """Build the correlations mart: one row per pair and shared date with at least ``min_obs`` observations.

    If either coin's returns are constant within the window, the row is kept with a null correlation.
    """
    tiles = Tiles.of(metrics_df, rows, min_obs, block_coins).sized_for_history()
    return tiles.apply(Tile.mart_rows, schemas.COIN_CORRELATIONS)


def current_correlations(
    metrics_df: DataFrame,
    rows: int = WINDOW,
    min_obs: int = MIN_OBSERVATIONS,
    block_coins: int = COINS_PER_BLOCK,
) -> DataFrame:
    """Return the rows of :func:`coin_correlations` for its latest date, without computing the history."""
    return CurrentPairs.of(Tiles.of(metrics_df, rows, min_obs, block_coins)).reduce(
        Tile.as_rows
    )


def changed_correlations(
    metrics_df: DataFrame, first_touched_df: DataFrame
) -> DataFrame:
    """Recompute each pair's mart rows from its coins' earliest ``first_touched`` date, skipping pairs without one."""

    def compute_changed_rows(tile: Tile) -> Iterator[pa.RecordBatch]:
        return tile.mart_rows(
            tile.coins["first_touched"].to_numpy(zero_copy_only=False)
        )

    tiles = Tiles.of(metrics_df).sized_for_history()
    series_df = materialize(tiles.series.join(first_touched_df, "coin_id", "left"))
    return replace(tiles, series=series_df).apply(
        compute_changed_rows, schemas.COIN_CORRELATIONS
    )


def affected_dates(metrics_df: DataFrame, first_touched_df: DataFrame) -> DataFrame:
    """Return each coin's dates on or after ``first_touched`` on which it has enough returns to be paired."""
    numbered_df = non_null_returns(metrics_df).withColumn(
        "n_obs", F.row_number().over(coin_date_window())
    )
    eligible_df = min_observations(numbered_df).join(first_touched_df, "coin_id")
    return eligible_df.filter(F.col("price_date") >= F.col("first_touched")).select(
        "coin_id", "first_touched", "price_date"
    )


def mark_refreshed(
    correlations_df: DataFrame, first_touched_df: DataFrame
) -> DataFrame:
    """Add a ``refreshed`` flag, true for rows on or after the earliest ``first_touched`` date of their two coins.

    ``first_touched_df`` is broadcast to avoid shuffling the correlations. It should contain only coins that can
    be paired, so its size is on the order of the square root of the pair count.
    """
    joined_df = correlations_df
    for side in ("base", "quote"):
        dates_df = first_touched_df.select("coin_id", "first_touched").toDF(
            f"{side}_coin_id", f"{side}_touched"
        )
        joined_df = joined_df.join(F.broadcast(dates_df), f"{side}_coin_id", "left")
    is_refreshed = (
        F.col("price_date") >= F.least("base_touched", "quote_touched")
    ).eqNullSafe(True)
    return joined_df.select(*correlations_df.columns, is_refreshed.alias("refreshed"))


def _plan_blocks_and_tasks(
    series: DataFrame, block_coins: int, min_tasks: int
) -> tuple[int, int]:
    """Return the number of blocks and tasks.

    With few coins, blocks shrink so that each task gets several tiles. No tile exceeds one task's share of the work.
    """
    n_coins = series.count()
    n_tasks = get_task_count(series.sparkSession)
    n_blocks = max(
        math.ceil(n_coins / block_coins),
        min(n_coins // _SMALLEST_BLOCK, math.isqrt(8 * n_tasks)),
    )
    n_blocks = max(n_blocks, math.ceil(math.sqrt(2 * min_tasks - 1)))
    n_tiles = n_blocks * (n_blocks + 1) // 2
    return n_blocks, max(
        min(n_tasks, n_tiles), math.ceil(n_tiles / (n_tiles // min_tasks))
    )


def pair_returns(
    returns_df: DataFrame, block_coins: int = COINS_PER_BLOCK, packed: bool = False
) -> DataFrame:
    """Return both log returns for each coin pair and shared date. A pair's rows are generated in a single task.

    With ``packed``, each pair is one row of date-ordered arrays, which the operators below process without a
    shuffle or sort.
    """
    series_df = materialize(
        pack_series(
            non_null_returns(returns_df).dropna(subset="coin_id"), "daily_log_return"
        )
    )
    pairs_df = (
        Tiles(series_df, WINDOW, 1, block_coins)
        .sized_for_history()
        .apply(Tile.shared_returns, _PACKED_PAIRS)
    )
    return pairs_df if packed else unpack_pairs(pairs_df)


def unpack_pairs(pairs_df: DataFrame) -> DataFrame:
    """Explode packed pairs into one row per pair and date."""
    array_cols = [
        field.name for field in pairs_df.schema if isinstance(field.dataType, ArrayType)
    ]
    return pairs_df.select(
        *pairs_df.drop(*array_cols).columns, F.inline(F.arrays_zip(*array_cols))
    )


def _is_packed(pairs_df: DataFrame) -> bool:
    return isinstance(pairs_df.schema["price_date"].dataType, ArrayType)


def _pair_date_window(pairs_df: DataFrame) -> WindowSpec:
    return Window.partitionBy(*PAIR_KEY).orderBy("price_date")


def rolling_correlation(pairs_df: DataFrame, rows: int = WINDOW) -> DataFrame:
    """Add ``corr_30d`` to paired returns. Avoids Spark's ``corr``, which raises on zero variance in ANSI mode."""
    if _is_packed(pairs_df):
        input_df = pairs_df.drop("corr_30d")
        schema = StructType(
            [*input_df.schema, StructField("corr_30d", ArrayType(schemas.DOUBLE))]
        )
        return input_df.mapInArrow(partial(with_correlations, rows), schema)
    window = _pair_date_window(pairs_df).rowsBetween(1 - rows, Window.currentRow)
    stddev_product = F.stddev_pop("base_return").over(window) * F.stddev_pop(
        "quote_return"
    ).over(window)
    corr = F.try_divide(
        F.covar_pop("base_return", "quote_return").over(window), stddev_product
    )
    return pairs_df.withColumn("corr_30d", corr).withColumn(
        "corr_30d", clamp(F.col("corr_30d"), -1.0, 1.0)
    )


def rolling_observations(pairs_df: DataFrame, rows: int = WINDOW) -> DataFrame:
    """Add ``n_obs``, the number of observations in each paired return's rolling window."""
    if _is_packed(pairs_df):
        n_dates = F.size("price_date")
        window_size = F.lit(rows).cast("long")
        warmup_counts = F.sequence(F.lit(1).cast("long"), F.least(n_dates, window_size))
        return pairs_df.withColumn(
            "n_obs",
            F.concat(warmup_counts, F.array_repeat(window_size, n_dates - rows)),
        )
    running_count = F.row_number().over(_pair_date_window(pairs_df))
    return pairs_df.withColumn(
        "n_obs", F.least(running_count, F.lit(rows)).cast("long")
    )


def min_observations(
    estimates_df: DataFrame, min_obs: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Drop unreliable estimates based on fewer than ``min_obs`` observations."""
    return estimates_df.filter(F.col("n_obs") >= min_obs)
