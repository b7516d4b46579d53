"""PCA factors and risk parity weights over the recent panel of returns.

With ``Z`` holding one 30-day unit vector per coin, the correlation matrix is ``Z Z'``. Its size is
quadratic in the number of coins, so it is never materialized: both problems are solved in the
30-dimensional space of days, and each coin's result is then derived from a dot product.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    annualize_volatility,
    dot_product,
    rounded_sort_key,
)
from tickloom.models.fitting import QuadraticApproximation, minimize, sum_over_blocks
from tickloom.operators.panels import PANEL_DAYS, recent_panel
from tickloom.schemas import DOUBLE, INT, STRING, build_schema
from tickloom.session import create_small_dataframe

MIN_EIGENVALUE = 1e-6

_LOADINGS_SCHEMA = build_schema(
    coin_id=STRING, factor_no=INT, loading=DOUBLE, explained_share=DOUBLE
)
_WEIGHTS_SCHEMA = build_schema(coin_id=STRING, volatility_ann=DOUBLE, weight=DOUBLE)


def return_factors(metrics: DataFrame, n_factors: int = 3) -> DataFrame:
    """Return each coin's loadings on the top principal components.

    Signs are normalized so that each factor's largest loading by magnitude is positive.
    """
    panel = recent_panel(metrics)
    gram = sum_over_blocks(
        panel, "unit", lambda unit_vectors: unit_vectors.T @ unit_vectors
    )
    if not gram.size:
        return create_small_dataframe(metrics.sparkSession, [], _LOADINGS_SCHEMA)

    # Z'Z has the same non-zero eigenvalues as Z Z', and its trace is the number of coins.
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(PANEL_DAYS, PANEL_DAYS))
    top_indices = [
        i
        for i in np.argsort(-eigenvalues)[:n_factors]
        if eigenvalues[i] > MIN_EIGENVALUE
    ]
    factor_structs = [
        F.struct(
            F.lit(factor_no).alias("factor_no"),
            dot_product(
                "unit", F.lit(eigenvectors[:, i] / np.sqrt(eigenvalues[i]))
            ).alias("loading"),
            F.lit(float(eigenvalues[i] / eigenvalues.sum())).alias("explained_share"),
        )
        for factor_no, i in enumerate(top_indices, start=1)
    ]
    loadings = panel.select("coin_id", F.inline(F.array(*factor_structs)))
    dominant_loading = F.min_by(
        "loading", F.struct(-rounded_sort_key(F.abs("loading")), "coin_id")
    )
    signs = loadings.groupBy("factor_no").agg(F.signum(dominant_loading).alias("sign"))
    # Safe to broadcast: there is only one row per factor.
    signed_loadings = loadings.join(F.broadcast(signs), "factor_no").withColumn(
        "loading", F.col("loading") * F.col("sign")
    )
    return signed_loadings.select(_LOADINGS_SCHEMA.names)


def risk_parity_weights(metrics: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """Compute the long-only weights that give every coin an equal risk contribution.

    Off-diagonal covariances are shrunk by ``shrinkage``, which makes the solution unique. A coin's
    exposure ``y`` (weight times standard deviation) then solves ``y * (shrinkage * y + portfolio_cov) = 1``,
    where ``portfolio_cov`` is ``1 - shrinkage`` times its covariance with the portfolio's daily returns
    ``Z'y``. Those 30 returns are found by minimizing the problem's convex dual.
    """
    panel = recent_panel(metrics)
    if panel.isEmpty():
        return create_small_dataframe(metrics.sparkSession, [], _WEIGHTS_SCHEMA)
    cov_scale = 1 - shrinkage

    def dual_objective(
        unit_vectors: np.ndarray, portfolio_returns: np.ndarray
    ) -> QuadraticApproximation:
        portfolio_cov = cov_scale * (unit_vectors @ portfolio_returns)
        exposure = np.exp(
            -np.arcsinh(portfolio_cov / np.sqrt(4 * shrinkage))
        ) / np.sqrt(shrinkage)
        value = np.sum(
            np.log(exposure) - shrinkage * exposure**2 / 2 - portfolio_cov * exposure
        )
        curvature = exposure / np.sqrt(portfolio_cov**2 + 4 * shrinkage)
        return (
            value,
            -cov_scale * (exposure @ unit_vectors),
            cov_scale**2 * (unit_vectors.T * curvature) @ unit_vectors,
        )

    portfolio_returns = minimize(
        panel,
        "unit",
        dual_objective,
        penalty=np.full(PANEL_DAYS, cov_scale),
        start=np.zeros(PANEL_DAYS),
    )
    exposure = F.exp(
        -F.asinh(
            dot_product(
                "unit", F.lit(cov_scale * portfolio_returns / np.sqrt(4 * shrinkage))
            )
        )
    )
    holdings = panel.withColumn("holding", exposure / F.col("deviation"))
    weight = F.col("holding") / holdings.agg(F.sum("holding")).scalar()
    return holdings.select(
        "coin_id",
        annualize_volatility(F.col("deviation")).alias("volatility_ann"),
        weight.alias("weight"),
    )
