"""Per-tile filters and partial aggregates for results that are much smaller than the full set of pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickloom.operators.graphs import boruvka_merges
from tickloom.operators.tile_correlations import Pairs, Tile

LOCAL_CLUSTERS_SCHEMA = "coin_id string, n_links long, anchor string"
MATRIX_CELLS_SCHEMA = (
    "a string, b string, row_index long, column_index long, corr_30d double"
)
DAILY_SUMS_SCHEMA = "price_date date, n_pairs long, n_defined long, n_strong long, total double, min_corr double, max_corr double"

# Correlations that are equal when rounded to this many decimals count as ties.
_TIE_DECIMALS = 9


def at_least(threshold: float, tile: Tile, pairs: Pairs) -> pa.RecordBatch:
    return tile.as_rows(pairs.take(pairs.corr >= threshold))


def extreme_peers(places: int, tile: Tile, pairs: Pairs) -> pa.RecordBatch:
    """Keep pairs in the top or bottom ``places`` correlations of either coin, breaking ties by the smaller id."""
    corr_matrix = np.full((len(tile.ids),) * 2, np.nan)
    corr_matrix[pairs.base, pairs.quote] = corr_matrix[pairs.quote, pairs.base] = (
        pairs.corr.round(_TIE_DECIMALS)
    )
    is_extreme = np.zeros(corr_matrix.shape, bool)
    for sign in (-1, 1):
        np.put_along_axis(
            is_extreme,
            np.argsort(sign * corr_matrix, kind="stable")[:, :places],
            True,
            axis=1,
        )
    return tile.as_rows(
        pairs.take((is_extreme | is_extreme.T)[pairs.base, pairs.quote])
    )


def strongest_forest(tile: Tile, pairs: Pairs) -> pa.RecordBatch:
    """Return the tile's maximum spanning forest. By the cycle property, no other pair can be in the global forest."""
    defined = pairs.take(~np.isnan(pairs.corr))
    ranked = defined.take(
        np.lexsort((defined.quote, defined.base, -defined.corr.round(_TIE_DECIMALS)))
    )
    return tile.as_rows(
        ranked.take(boruvka_merges(ranked.base, ranked.quote, len(tile.ids)).edges)
    )


def local_clusters(linking: float, tile: Tile, pairs: Pairs) -> pa.RecordBatch:
    """Return each paired coin's degree within the tile and the representative of its connected component."""
    edges = pairs.take(pairs.corr >= linking)
    n_coins = len(tile.ids)
    columns = {
        "coin_id": tile.ids,
        "n_links": np.bincount(
            np.concatenate([edges.base, edges.quote]), minlength=n_coins
        ),
        "anchor": tile.ids.take(
            boruvka_merges(edges.base, edges.quote, n_coins).components
        ),
    }
    return pa.record_batch(columns).take(np.union1d(pairs.base, pairs.quote))


def matrix_cells(tile: Tile, pairs: Pairs) -> pa.RecordBatch:
    """Return the tile's cells of the symmetric correlation matrix. Coins must have their index in ``row_no``."""
    corr_matrix = np.full((len(tile.ids),) * 2, np.nan)
    corr_matrix[pairs.base, pairs.quote] = corr_matrix[pairs.quote, pairs.base] = (
        pairs.corr
    )
    a, b = np.nonzero(tile.meets)
    row_numbers = tile.coins["row_no"]
    cells = pa.array(corr_matrix[a, b], from_pandas=True)
    columns = [
        tile.ids.take(a),
        tile.ids.take(b),
        row_numbers.take(a),
        row_numbers.take(b),
        cells,
    ]
    return pa.record_batch(columns, ["a", "b", "row_index", "column_index", "corr_30d"])


def daily_sums(strong: float, tile: Tile) -> Iterator[pa.RecordBatch]:
    """Yield the tile's partial aggregates per date: the counts, sum, min and max of its correlations."""
    n_dates = len(tile.calendar)
    counts = {
        name: np.zeros(n_dates, np.int64)
        for name in ("n_pairs", "n_defined", "n_strong")
    }
    total = np.zeros(n_dates)
    min_corr = np.full(n_dates, np.inf)
    max_corr = np.full(n_dates, -np.inf)
    for pairs in tile.history():
        defined = pairs.take(~np.isnan(pairs.corr))
        for name, days in zip(
            counts,
            (pairs.day, defined.day, defined.day[defined.corr >= strong]),
            strict=True,
        ):
            counts[name] += np.bincount(days, minlength=n_dates)
        total += np.bincount(defined.day, defined.corr, n_dates)
        np.minimum.at(min_corr, defined.day, defined.corr)
        np.maximum.at(max_corr, defined.day, defined.corr)
    stats = {"total": total, "min_corr": min_corr, "max_corr": max_corr}
    masked_stats = {
        name: pa.array(column, mask=counts["n_defined"] == 0)
        for name, column in stats.items()
    }
    yield pa.record_batch(
        {"price_date": tile.calendar, **counts, **masked_stats}
    ).filter(counts["n_pairs"] > 0)
