"""Test the models against dense single-machine references and synthetic data with known ground truth."""

import numpy as np
import pandas as pd
from pytest import approx

from tests.builders import make_closes_df, day, make_log_returns_df, collect_sorted_rows
from tests.comparison import run_sql
from tickloom import schemas
from tickloom.models import (
    anomalies,
    fitting,
    forecasts,
    garch,
    portfolio,
    regimes,
    segments,
)
from tickloom.operators.metrics import coin_metrics
from tickloom.queries import models
from tickloom.queries.catalog import sql_for
from tickloom.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from tickloom.session import create_small_dataframe

KEY_COLUMNS = ["coin_id", "price_date"]
SUMMARY_SCHEMA = build_schema(
    coin_id=STRING,
    n_days=LONG,
    total_return=DOUBLE,
    volatility_ann=DOUBLE,
    max_drawdown=DOUBLE,
)


def run_reference_sql(name, data_dir, sort_by=KEY_COLUMNS) -> pd.DataFrame:
    return (
        run_sql(sql_for(name), data_dir)
        .to_pandas(date_as_object=False)
        .sort_values(sort_by, ignore_index=True)
    )


def to_sorted_pandas(df, sort_by) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas(date_as_object=False)
        .sort_values(sort_by, ignore_index=True)
    )


def dense_panel(data_dir) -> pd.DataFrame:
    metrics = run_reference_sql("coin_metrics", data_dir)
    dates = pd.date_range(end=metrics.price_date.max(), periods=30)
    panel = metrics.pivot(
        index="price_date", columns="coin_id", values="daily_log_return"
    ).reindex(dates)
    panel = panel.loc[:, panel.count() >= 15].fillna(0)
    return panel.loc[:, panel.nunique() > 1]


def split_with_next_day_outcome(
    daily_df: pd.DataFrame, column: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return training and holdout sets, with the next calendar day's ``column`` as ``outcome``."""
    outcomes = daily_df[[*KEY_COLUMNS, column]].set_axis(
        ["coin_id", "target_date", "outcome"], axis=1
    )
    examples = daily_df.assign(
        target_date=daily_df.price_date + pd.Timedelta(days=1)
    ).merge(outcomes)
    is_holdout = examples.target_date > examples.target_date.max() - pd.Timedelta(
        days=7
    )
    return examples[~is_holdout], examples[is_holdout]


def assert_equal_risk_contributions(result: pd.DataFrame, panel: pd.DataFrame):
    covariance = panel.cov().to_numpy()
    shrunk_covariance = 0.9 * covariance + 0.1 * np.diag(np.diag(covariance))
    contributions = result.weight.to_numpy() * (
        shrunk_covariance @ result.weight.to_numpy()
    )
    assert list(result.coin_id) == list(panel.columns)
    assert result.weight.min() > 0 and result.weight.sum() == approx(1)
    assert contributions == approx(contributions.mean(), rel=1e-8, abs=0)
    assert result.volatility_ann.to_numpy() == approx(
        np.sqrt(365 * np.diag(covariance))
    )


def test_risk_parity_with_far_more_coins_than_days(spark):
    rng = np.random.default_rng(0)
    market_returns = rng.normal(size=(30, 1)) * rng.uniform(0.5, 3, 600)
    returns = (market_returns + rng.normal(size=(30, 600))) * 10 ** rng.uniform(
        -5, -1, 600
    )
    panel = pd.DataFrame(returns, columns=[f"coin{n:03}" for n in range(600)])
    assert_equal_risk_contributions(
        to_sorted_pandas(
            portfolio.risk_parity_weights(
                make_log_returns_df(spark, panel.to_dict("list"))
            ),
            "coin_id",
        ),
        panel,
    )


def test_portfolio_models_handle_two_one_and_zero_coins(spark):
    returns = np.random.default_rng(1).normal(size=30)
    anticorrelated_df = make_log_returns_df(
        spark, {"a": returns.tolist(), "b": (-2 * returns).tolist()}
    )
    assert collect_sorted_rows(portfolio.return_factors(anticorrelated_df)) == [
        approx(("a", 1, 0.5**0.5, 1)),
        approx(("b", 1, -(0.5**0.5), 1)),
    ]

    ineligible_series = {"flat": [0.1] * 30, "short": returns[:14].tolist()}
    single_eligible_df = make_log_returns_df(
        spark, {"a": returns.tolist(), **ineligible_series}
    )
    assert collect_sorted_rows(
        portfolio.risk_parity_weights(single_eligible_df), "weight"
    ) == [(1.0,)]
    assert portfolio.risk_parity_weights(
        make_log_returns_df(spark, ineligible_series)
    ).isEmpty()
    assert portfolio.return_factors(make_log_returns_df(spark, {})).isEmpty()


def test_volatility_forecast_is_empty_when_fit_is_rank_deficient(spark):
    # In a coin's first seven days, the weekly and monthly mean features are identical (collinear).
    rng = np.random.default_rng(2)
    rows = [
        (f"coin{coin}", day(n), rng.uniform(0.1, 2))
        for coin in range(20)
        for n in range(15)
    ]
    realized_df = create_small_dataframe(
        spark,
        rows,
        build_schema(coin_id=STRING, price_date=DATE, realized_vol_ann=DOUBLE),
    )
    assert forecasts.volatility_forecast(realized_df).isEmpty()
    assert forecasts.volatility_forecast(realized_df, holdout_days=6).count() == 120
    assert forecasts.volatility_forecast(realized_df.limit(0)).isEmpty()


def test_large_move_classifier_requires_both_classes(spark):
    assert forecasts.large_move_classifier(
        coin_metrics(
            make_closes_df(spark, {"calm": [100.0 + n % 2 for n in range(30)]})
        )
    ).isEmpty()


def test_newtons_method_backtracks_when_full_step_overshoots(spark):
    def pseudo_huber_loss(batch, x):
        residual = x - batch[:, 0]
        loss = np.sqrt(1 + residual**2)
        return loss.sum(), np.sum(residual / loss), np.sum(loss**-3)

    points_df = spark.range(3, numPartitions=2).selectExpr("array(double(id)) AS point")
    assert fitting.minimize(
        points_df,
        "point",
        pseudo_huber_loss,
        penalty=np.zeros(1),
        start=np.array([12.0]),
    ) == approx([1.0])


def reference_garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood = (
            log_likelihood - (np.log(2 * np.pi * variance) + value**2 / variance) / 2
        )
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(365 * variance), np.sqrt(365 * long_run_variance)


def test_garch_recovers_parameters_from_long_series(spark):
    rng = np.random.default_rng(3)
    variance = 1.0
    returns = []
    for _ in range(4_000):
        returns.append(rng.normal() * variance**0.5)
        variance = 0.05 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    fits_df = garch.garch_volatility(make_log_returns_df(spark, {"a": returns}))
    assert collect_sorted_rows(fits_df, "alpha", "beta") == [
        approx((0.15, 0.8), abs=0.04)
    ]


def assert_kmeans_converged(result: pd.DataFrame) -> float:
    """Assert that each coin is assigned to its nearest centroid and return the sum of squared distances."""
    points = result[list(segments.SCORE_SOURCE_COLUMNS)]
    assigned_distances = np.linalg.norm(
        points - points.groupby(result.segment).transform("mean"), axis=1
    )
    centroids = points.groupby(result.segment).mean().to_numpy()
    assert (
        assigned_distances
        <= np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).min(axis=1)
        + 0.01
    ).all()
    return np.sum(assigned_distances**2)


def test_segment_cost_is_close_to_brute_force_optimum(spark):
    rng = np.random.default_rng(4)
    result = to_sorted_pandas(
        segments.coin_segments(
            create_small_dataframe(
                spark, [(f"c{n}", 20, *rng.random(3)) for n in range(8)], SUMMARY_SCHEMA
            )
        ),
        "coin_id",
    )
    points = result[list(segments.SCORE_SOURCE_COLUMNS)].to_numpy()
    membership = (
        np.indices([4] * 8).reshape(8, -1).T[:, None, :] == np.arange(4)[:, None]
    )
    explained_ss = ((membership @ points) ** 2).sum(axis=2) / np.maximum(
        membership.sum(axis=2), 1
    )
    assert assert_kmeans_converged(result) <= 1.1 * (
        np.sum(points**2) - explained_ss.sum(axis=1).max()
    )


def test_segments_weight_tied_scores_by_coin_count(spark):
    coin_counts = {
        (0, 2, 5): 1,
        (1, 0, 3): 20,
        (2, 1, 2): 40,
        (3, 3, 4): 1,
        (4, 4, 1): 1,
        (5, 5, 0): 1,
    }
    rows = [
        (f"{features}{n}", 20, *map(float, features))
        for features, count in coin_counts.items()
        for n in range(count)
    ]
    result = to_sorted_pandas(
        segments.coin_segments(create_small_dataframe(spark, rows, SUMMARY_SCHEMA)),
        "coin_id",
    )
    assert assert_kmeans_converged(result) == approx(0.455, abs=0.001)


def test_segment_cost_does_not_exceed_ground_truth_with_many_distinct_coins(spark):
    rng = np.random.default_rng(5)
    cluster_offsets = [(0, 0, 0), (0, 9, 9), (9, 0, 9), (9, 9, 0)]
    rows = [
        (f"{n % 4}-{n}", 20, *(cluster_offsets[n % 4] + rng.random(3)))
        for n in range(1200)
    ]
    result = to_sorted_pandas(
        segments.coin_segments(create_small_dataframe(spark, rows, SUMMARY_SCHEMA)),
        "coin_id",
    )
    points = result[list(segments.SCORE_SOURCE_COLUMNS)]
    ground_truth_cost = (
        ((points - points.groupby(result.coin_id.str[0]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert assert_kmeans_converged(result) <= ground_truth_cost + 1e-9
    assert set(result.segment) == {1, 2, 3, 4}


def test_each_distinct_score_gets_own_segment_when_fewer_than_k(spark):
    rows = [
        ("a", 16, 0.0, 0.0, 0.0),
        ("b", 16, 1e-12, 0.0, 0.0),
        ("c", 16, 1.0, 1.0, -1.0),
        ("young", 15, 9.0, 9.0, 0.0),
    ]
    summary_df = create_small_dataframe(spark, rows, SUMMARY_SCHEMA)
    assert collect_sorted_rows(
        segments.coin_segments(summary_df), "coin_id", "segment"
    ) == [("a", 1), ("b", 1), ("c", 2)]
    assert segments.coin_segments(summary_df.limit(0)).isEmpty()


def test_regimes_detect_simulated_switches_without_false_positives(spark):
    rng = np.random.default_rng(6)
    is_turbulent = np.arange(400) // 50 % 2 == 1
    series = {
        "switching": (
            rng.normal(size=400) * np.where(is_turbulent, 0.08, 0.02)
        ).tolist(),
        "steady": rng.normal(scale=0.08, size=400).tolist(),
        "flat": [0.0] * 30,
        "single": [0.5],
    }
    result = to_sorted_pandas(
        regimes.coin_regimes(make_log_returns_df(spark, series)), KEY_COLUMNS
    )
    switching = result[result.coin_id == "switching"]
    others = result[result.coin_id != "switching"]
    assert np.mean((switching.regime == "turbulent") == is_turbulent) > 0.95
    assert switching.calm_vol_ann.iloc[0] == approx(0.02 * 365**0.5, rel=0.15)
    assert switching.turbulent_vol_ann.iloc[0] == approx(0.08 * 365**0.5, rel=0.15)
    assert (
        len(others) == 431
        and set(others.regime) == {"calm"}
        and others.turbulent_vol_ann.isna().all()
    )

    single_coin_result = to_sorted_pandas(
        regimes.coin_regimes(
            make_log_returns_df(spark, {"switching": series["switching"]})
        ),
        KEY_COLUMNS,
    )
    assert single_coin_result.turbulent_probability.to_numpy() == approx(
        switching.turbulent_probability.to_numpy()
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng = np.random.default_rng(7)
    injected_anomalies = {
        ("c1", 40): "return",
        ("c2", 50): "range",
        ("c3", 60): "volume",
        ("c4", 79): "market_cap",
    }
    rows = []
    for coin_index in range(12):
        coin = f"c{coin_index}"
        scale = 0.01 * (1 + coin_index)
        close = 100.0
        for n in range(80):
            anomaly_type = injected_anomalies.get((coin, n))
            open_price = close
            close = close * np.exp(rng.normal() * scale + (anomaly_type == "return"))
            high = max(open_price, close) * np.exp(
                abs(rng.normal()) * scale / 2 + (anomaly_type == "range")
            )
            low = min(open_price, close) * np.exp(-abs(rng.normal()) * scale / 2)
            volume = (
                None
                if coin_index == 0
                else np.exp(rng.normal() / 4 + 8 * (anomaly_type == "volume"))
            )
            market_cap = (
                0.0
                if coin_index == 0
                else close * (1e9 if anomaly_type == "market_cap" else 1e6)
            )
            rows.append(
                (
                    coin,
                    day(n),
                    open_price,
                    high,
                    low,
                    close,
                    volume,
                    market_cap,
                    24,
                    True,
                    None,
                    None,
                )
            )

    result = to_sorted_pandas(
        anomalies.anomalous_days(
            create_small_dataframe(spark, rows, schemas.CANDLE_FACT)
        ),
        "anomaly_score",
    )
    top_anomalies = result.tail(4)
    assert {
        (row.coin_id, (row.price_date.date() - day(0)).days)
        for row in top_anomalies.itertuples()
    } == set(injected_anomalies)
    assert (
        dict(zip(top_anomalies.coin_id, top_anomalies.main_signal)).items()
        >= {
            "c2": "range",
            "c3": "volume",
            "c4": "market_cap",
        }.items()
    )
    assert top_anomalies.is_anomalous.all() and result.is_anomalous.mean() < 0.01
