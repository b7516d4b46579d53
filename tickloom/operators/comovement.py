"""Analytics derived from coin correlations: peers, trend, clusters, spanning tree and pair spreads.

The outputs are far smaller than the input pairs. Given ``CurrentPairs``, each tile is reduced within its task,
so the pairs are never stored or shuffled. The latest rows of a stored mart can be passed instead.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import rounded_sort_key
from tickloom.operators import tile_summaries
from tickloom.operators.correlations import PAIR_KEY, CurrentPairs, Tiles
from tickloom.operators.graphs import MAX_SINGLE_TASK_EDGES, minimum_spanning_forest
from tickloom.operators.keyed import skew_join_aggregate, top_n_per_key
from tickloom.operators.serving import mirror_pairs
from tickloom.sources.scratch import materialize

STRONG_CORRELATION = 0.8
CLUSTER_LINK_THRESHOLD = 0.7

# A spread standard deviation below this is floating-point noise around an exact fit.
FLAT_SPREAD_TOLERANCE = 1e-9


def _candidate_pairs(latest: CurrentPairs | DataFrame, prune_fn: Callable) -> DataFrame:
    return latest.reduce(prune_fn) if isinstance(latest, CurrentPairs) else latest


def top_correlated_peers(
    latest: CurrentPairs | DataFrame, places: int = 5
) -> DataFrame:
    """Return each coin's peers with the highest (``closest``) and lowest (``farthest``) current correlation."""
    candidates_df = _candidate_pairs(
        latest, partial(tile_summaries.extreme_peers, places)
    )
    peers_df = mirror_pairs(candidates_df.filter(F.col("corr_30d").isNotNull())).select(
        F.col("a").alias("coin_id"),
        F.col("b").alias("peer_id"),
        "corr_30d",
        rounded_sort_key("corr_30d").alias("strength"),
    )
    sides_df = peers_df.withColumn("side", F.explode(F.lit(["closest", "farthest"])))
    sort_key = F.when(F.col("side") == "closest", -F.col("strength")).otherwise(
        F.col("strength")
    )
    return top_n_per_key(
        sides_df, ["coin_id", "side"], [sort_key, "peer_id"], places
    ).select("coin_id", "side", "place", "peer_id", "corr_30d")


def correlation_trend(tiles: Tiles, threshold: float = STRONG_CORRELATION) -> DataFrame:
    """Return daily summary statistics of the correlations across all pairs."""
    partial_sums_df = tiles.apply(
        partial(tile_summaries.daily_sums, threshold), tile_summaries.DAILY_SUMS_SCHEMA
    )
    return partial_sums_df.groupBy("price_date").agg(
        F.sum("n_pairs").alias("n_pairs"),
        (F.sum("n_pairs") - F.sum("n_defined")).alias("n_undefined"),
        F.try_divide(F.sum("total"), F.sum("n_defined")).alias("mean_corr"),
        F.min("min_corr").alias("min_corr"),
        F.max("max_corr").alias("max_corr"),
        F.sum("n_strong").alias("n_strong"),
    )


def correlation_clusters(
    latest: CurrentPairs | DataFrame,
    linking: float = CLUSTER_LINK_THRESHOLD,
    final_edges: int = MAX_SINGLE_TASK_EDGES,
) -> DataFrame:
    """Cluster coins into connected components of strongly correlated pairs, labeled by their smallest coin id."""
    if isinstance(latest, CurrentPairs):
        cluster_tile = partial(tile_summaries.local_clusters, linking)
        members_df = materialize(
            latest.reduce(cluster_tile, tile_summaries.LOCAL_CLUSTERS_SCHEMA)
        )
    else:
        n_links = (
            (F.col("corr_30d") >= linking)
            .eqNullSafe(True)
            .cast("long")
            .alias("n_links")
        )
        members_df = mirror_pairs(latest).select(
            F.col("a").alias("coin_id"), n_links, F.col("b").alias("anchor")
        )
    linked_df = (
        members_df.filter("n_links > 0 AND coin_id != anchor")
        .select("coin_id", "anchor")
        .toDF(*PAIR_KEY)
    )
    edges_df = linked_df.withColumn("cost", F.xxhash64(*PAIR_KEY))
    coins_df = (
        members_df.groupBy("coin_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(
            minimum_spanning_forest(edges_df, final_edges).components, "coin_id", "left"
        )
        .withColumn("component", F.coalesce("component", "coin_id"))
    )
    clusters_df = coins_df.groupBy("component").agg(
        F.min("coin_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return skew_join_aggregate(coins_df, clusters_df, ["component"]).select(
        "coin_id", "cluster_id", "cluster_size", "n_links"
    )


def correlation_spanning_tree(
    latest: CurrentPairs | DataFrame, final_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return the edges of the maximum spanning forest of the correlation graph."""
    candidates_df = _candidate_pairs(latest, tile_summaries.strongest_forest)
    pairs_df = candidates_df.filter(F.col("corr_30d").isNotNull()).select(
        *PAIR_KEY, "corr_30d", (-rounded_sort_key("corr_30d")).alias("cost")
    )
    return minimum_spanning_forest(pairs_df, final_edges).edges


def pair_spread_models(
    latest: CurrentPairs | DataFrame,
    metrics_df: DataFrame,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Fit a hedge ratio on the log closes of each strongly correlated pair and summarize the residual spread.

    ``persistence`` near 1 indicates little mean reversion; ``latest_z`` is the z-score of the latest spread.
    """

    def select_log_closes(side: str) -> DataFrame:
        return metrics_df.select(
            F.col("coin_id").alias(f"{side}_coin_id"),
            "price_date",
            F.log("close_usd").alias(side),
        )

    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("price_date")
    full_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spreads_df = (
        _candidate_pairs(latest, partial(tile_summaries.at_least, threshold))
        .filter(F.col("corr_30d") >= threshold)
        .select(*PAIR_KEY)
        .join(select_log_closes("base"), "base_coin_id")
        .join(select_log_closes("quote"), ["quote_coin_id", "price_date"])
        .withColumns(
            {
                "hedge_ratio": F.regr_slope("base", "quote").over(full_window),
                "base_offset": F.col("base") - F.avg("base").over(full_window),
                "quote_offset": F.col("quote") - F.avg("quote").over(full_window),
            }
        )
        .withColumn(
            "spread",
            F.col("base_offset") - F.col("hedge_ratio") * F.col("quote_offset"),
        )
        .withColumn("previous", F.lag("spread").over(pair_window))
    )
    spread_stddev = F.stddev_samp("spread")
    has_variance = spread_stddev >= FLAT_SPREAD_TOLERANCE
    persistence = F.try_divide(
        F.sum(F.col("spread") * F.col("previous")),
        F.sum(F.col("previous") * F.col("previous")),
    )
    return spreads_df.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("n_days"),
        F.max("hedge_ratio").alias("hedge_ratio"),
        F.when(~has_variance, 0.0).otherwise(spread_stddev).alias("spread_sd"),
        F.when(has_variance, persistence).alias("persistence"),
        F.when(has_variance, F.max_by("spread", "price_date") / spread_stddev).alias(
            "latest_z"
        ),
    )
