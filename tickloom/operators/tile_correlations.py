"""NumPy kernels that each task of :mod:`~tickloom.operators.correlations` runs on one tile of coins."""

from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.operators.series import SeriesBatch

# Small enough for the intermediate arrays to fit in the CPU cache.
_WINDOWS_PER_CHUNK = 2_048
# Large enough to amortize the overhead of passing a batch to Spark.
_ROWS_PER_BATCH = 20_000
# Large enough to produce long runs of the same date, while using about 20 MB of arrays.
_ROWS_PER_SORT = 500_000


class Pairs(NamedTuple):
    """Pairwise correlations, NaN where undefined. Coins and dates are stored as indices into the tile."""

    base: np.ndarray
    quote: np.ndarray
    day: np.ndarray
    corr: np.ndarray
    n_obs: np.ndarray

    def take(self, rows: np.ndarray) -> "Pairs":
        return Pairs(*(column[rows] for column in self))


class Tile:
    """The packed returns of one or two blocks of coins, as a coin-by-date matrix sorted by coin id."""

    def __init__(self, series: pa.RecordBatch, rows: int, min_obs: int):
        self.rows, self.min_obs = rows, min_obs
        self.coins = series.sort_by("coin_id")
        self.ids = self.coins["coin_id"]
        batch = SeriesBatch(self.coins)
        self.calendar, date_indices = np.unique(
            batch.values("price_date"), return_inverse=True
        )
        self.returns = np.full((len(self.ids), len(self.calendar)), np.nan)
        self.returns[batch.owners(), date_indices] = batch.values("daily_log_return")
        self.has_return = ~np.isnan(self.returns)
        self.has_row = np.zeros(self.returns.shape, bool)
        self.has_row[batch.owners(), date_indices] = True

        # Coins of the same block share many tiles. To avoid duplicates, pair them only in that block's diagonal tile.
        block = self.coins["block"].to_numpy()
        self.meets = (block[:, None] != block) | (
            self.coins["low_block"][0] == self.coins["high_block"][0]
        )

    def as_rows(self, pairs: Pairs) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "base_coin_id": self.ids.take(pairs.base),
                "quote_coin_id": self.ids.take(pairs.quote),
                "price_date": self.calendar[pairs.day],
                "corr_30d": pa.array(pairs.corr, from_pandas=True),
                "n_obs": pairs.n_obs,
            }
        )

    def shared_returns(self) -> Iterator[pa.RecordBatch]:
        """Yield one row per pair with shared dates, holding those dates and both coins' returns as date-ordered arrays."""
        for base, is_quote in enumerate(
            np.triu(self.meets, 1) & (self.has_row @ self.has_row.T)
        ):
            quotes = np.flatnonzero(is_quote)
            days = np.flatnonzero(self.has_row[base])
            if not len(quotes):
                continue
            is_shared = self.has_row[np.ix_(quotes, days)]
            pair, position = np.nonzero(is_shared)
            day = days[position]
            offsets = pa.array(np.append(0, is_shared.sum(axis=1).cumsum()), pa.int32())
            yield pa.record_batch(
                {
                    "base_coin_id": self.ids.take(np.full(len(quotes), base)),
                    "quote_coin_id": self.ids.take(quotes),
                    "price_date": pa.ListArray.from_arrays(
                        offsets, pa.array(self.calendar[day])
                    ),
                    "base_return": pa.ListArray.from_arrays(
                        offsets, self.returns[base, day]
                    ),
                    "quote_return": pa.ListArray.from_arrays(
                        offsets, self.returns[quotes[pair], day]
                    ),
                }
            )

    def mart_rows(
        self, first_dates: np.ndarray | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield the rows of :meth:`history` in large date-sorted runs, so the key columns compress well in Parquet."""
        for pairs in self.history(first_dates, _ROWS_PER_SORT):
            order = np.argsort(pairs.day, kind="stable")
            for start in range(0, len(order), _ROWS_PER_BATCH):
                yield self.as_rows(pairs.take(order[start : start + _ROWS_PER_BATCH]))

    def history(
        self, first_dates: np.ndarray | None = None, batch_rows: int = _ROWS_PER_BATCH
    ) -> Iterator[Pairs]:
        """Yield batches of all pairs on all dates. With ``first_dates``, a pair starts at the earlier of its two dates."""
        first_days = (
            np.zeros(len(self.ids), int)
            if first_dates is None
            else np.searchsorted(self.calendar, first_dates)
        )
        pending, n_pending = [], 0
        for base, is_quote in enumerate(
            np.triu(self.meets, 1)
            & (np.minimum.outer(first_days, first_days) < len(self.calendar))
        ):
            quotes = np.flatnonzero(is_quote)
            days = np.flatnonzero(self.has_return[base])
            pending.append(
                self._windows(
                    base, quotes, days, np.minimum(first_days[base], first_days[quotes])
                )
            )
            n_pending += len(pending[-1].base)
            if n_pending >= batch_rows or base == len(self.ids) - 1:
                yield Pairs(*map(np.concatenate, zip(*pending, strict=True)))
                pending, n_pending = [], 0

    def on_date(self, day: date) -> Pairs:
        """Compute correlations on ``day``, looking back only as far as needed. Every coin must have a return that day."""
        end = int(np.searchsorted(self.calendar, np.datetime64(day)))
        n_obs = np.minimum(self._shared_dates(end), self.rows)
        is_eligible = np.triu(self.meets, 1) & (n_obs >= self.min_obs)
        days_by_coin = [np.flatnonzero(row) for row in self.has_return[:, : end + 1]]
        corr = np.full(is_eligible.shape, np.nan)
        is_pending = is_eligible.copy()

        # Coins whose trailing windows cover the same dates need only one matrix product.
        coins_by_window = defaultdict(list)
        for coin, days in enumerate(days_by_coin):
            coins_by_window[tuple(days[-self.rows :].tolist())].append(coin)
        for days, coins in coins_by_window.items():
            corr[np.ix_(coins, coins)] = _pearson_matrix(
                self.returns[np.ix_(coins, days)]
            )
            is_pending[np.ix_(coins, coins)] = False

        for base in np.flatnonzero(is_pending.any(axis=1)):
            quotes = np.flatnonzero(is_pending[base])
            lookback = 2 * self.rows
            while len(quotes):
                candidates = self._windows(
                    base,
                    quotes,
                    days_by_coin[base][-lookback:],
                    np.full(len(quotes), end),
                )
                complete = candidates.take(
                    candidates.n_obs == n_obs[base, candidates.quote]
                )
                corr[base, complete.quote], is_pending[base, complete.quote] = (
                    complete.corr,
                    False,
                )
                quotes = np.flatnonzero(
                    is_pending[base] & (lookback < len(days_by_coin[base]))
                )
                lookback = 2 * lookback
        base, quote = np.nonzero(is_eligible)
        return Pairs(
            base, quote, np.full(len(base), end), corr[is_eligible], n_obs[is_eligible]
        )

    def newest_dates(self) -> pa.Array:
        """Return each coin's latest date with a correlation in this tile, using only counts of shared dates."""
        is_pair = self.meets & (self._shared_dates(len(self.calendar)) >= self.min_obs)
        np.fill_diagonal(is_pair, False)
        is_paired = self.has_return & (
            is_pair.astype(np.float32) @ self.has_return.astype(np.float32) > 0
        )
        return pa.array(
            self.calendar[::-1][is_paired[:, ::-1].argmax(axis=1)],
            mask=~is_paired.any(axis=1),
        )

    def _shared_dates(self, end: int) -> np.ndarray:
        present = self.has_return[:, : end + 1].astype(np.float32)
        return (present @ present.T).astype(np.int64)

    def _windows(
        self, base: int, quotes: np.ndarray, days: np.ndarray, first_days: np.ndarray
    ) -> Pairs:
        """Compute rolling correlations of ``base`` with each quote over ``days``, from its ``first_days`` entry on."""
        quote_returns = self.returns[np.ix_(quotes, days)]
        # The shared dates of all pairs are flattened into one array, so each window is a contiguous range.
        is_shared = ~np.isnan(quote_returns)
        pair, position = np.nonzero(is_shared)
        day = days[position]
        n_obs = np.minimum(is_shared.cumsum(axis=1)[is_shared], self.rows)
        ends = np.flatnonzero((n_obs >= self.min_obs) & (day >= first_days[pair]))
        corr = _trailing_pearson(
            self.returns[base, day],
            quote_returns[is_shared],
            ends,
            n_obs[ends],
            self.rows,
        )
        return Pairs(
            np.full(len(ends), base), quotes[pair[ends]], day[ends], corr, n_obs[ends]
        )


def with_correlations(
    rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``corr_30d`` array to packed pairs: the rolling correlation over ``rows`` dates, null for zero variance."""
    for pairs in batches:
        lengths = SeriesBatch(pairs).lengths()
        offsets = np.append(0, lengths.cumsum())
        ends = np.arange(offsets[-1])
        sizes = np.minimum(ends - np.repeat(offsets[:-1], lengths) + 1, rows)
        base, quote = map(SeriesBatch(pairs).values, ("base_return", "quote_return"))
        corr = pa.array(
            _trailing_pearson(base, quote, ends, sizes, rows), from_pandas=True
        )
        yield pairs.append_column(
            "corr_30d", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), corr)
        )


def _pearson_matrix(windows: np.ndarray) -> np.ndarray:
    """Correlate all rows. Subtracting each row's last value makes a constant row exactly zero, so it yields NaN."""
    deviations = windows - windows[:, -1:]
    deviations -= deviations.mean(axis=1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        normalized = deviations / np.linalg.norm(deviations, axis=1, keepdims=True)
    return np.clip(normalized @ normalized.T, -1.0, 1.0)


def _trailing_pearson(
    x: np.ndarray, y: np.ndarray, ends: np.ndarray, sizes: np.ndarray, rows: int
) -> np.ndarray:
    """Correlate ``x`` and ``y`` over windows of length ``sizes`` ending at ``ends``; NaN if either is constant.

    Each window is shifted by its last value. This avoids catastrophic cancellation in the sums and
    makes a constant window exactly zero.
    """
    if not len(ends):
        return np.zeros(0)
    views = [
        sliding_window_view(np.concatenate([np.zeros(rows - 1), values]), rows)
        for values in (x, y)
    ]
    corr = np.empty(len(ends))
    for start in range(0, len(ends), _WINDOWS_PER_CHUNK):
        chunk = slice(start, start + _WINDOWS_PER_CHUNK)
        n = sizes[chunk]
        with np.errstate(divide="ignore", invalid="ignore"):
            dx, dy = (_offsets_from_last(view[ends[chunk]], n) for view in views)
            sum_x, sum_y = np.einsum("ij->i", dx), np.einsum("ij->i", dy)
            xy = np.einsum("ij,ij->i", dx, dy) - sum_x * sum_y / n
            xx = np.einsum("ij,ij->i", dx, dx) - sum_x * sum_x / n
            yy = np.einsum("ij,ij->i", dy, dy) - sum_y * sum_y / n
            corr[chunk] = xy / np.sqrt(xx * yy)
    return np.clip(corr, -1.0, 1.0)


def _offsets_from_last(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Subtract each row's last value and zero out all but its last ``sizes`` positions."""
    offsets = windows - windows[:, -1:]
    width = windows.shape[1]
    partial_rows = np.flatnonzero(sizes < width)
    offsets[partial_rows] = np.where(
        np.arange(width) >= width - sizes[partial_rows, None],
        offsets[partial_rows],
        0.0,
    )
    return offsets
