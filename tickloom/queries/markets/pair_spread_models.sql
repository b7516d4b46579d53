-- uses: latest_correlations, coin_metrics
WITH closes AS (
    SELECT base_coin_id, quote_coin_id, b.price_date, ln(b.close_usd) AS y, ln(q.close_usd) AS x
    FROM latest_correlations
    JOIN coin_metrics b ON b.coin_id = base_coin_id
    JOIN coin_metrics q ON q.coin_id = quote_coin_id AND q.price_date = b.price_date
    WHERE corr_30d >= 0.8
), lines AS (
    SELECT base_coin_id, quote_coin_id, regr_slope(y, x) AS hedge_ratio, regr_intercept(y, x) AS level FROM closes
    GROUP BY ALL
), spreads AS (
    SELECT *, y - level - hedge_ratio * x AS spread,
        lag(spread) OVER (PARTITION BY base_coin_id, quote_coin_id ORDER BY price_date) AS previous
    FROM closes JOIN lines USING (base_coin_id, quote_coin_id)
)
SELECT base_coin_id, quote_coin_id, count(*) AS n_days, hedge_ratio,
    CASE WHEN stddev_samp(spread) < 1e-9 THEN 0 ELSE stddev_samp(spread) END AS spread_sd,
    CASE WHEN spread_sd > 0 THEN sum(spread * previous) / sum(previous * previous) END AS persistence,
    last(spread ORDER BY price_date) / nullif(spread_sd, 0) AS latest_z
FROM spreads
GROUP BY base_coin_id, quote_coin_id, hedge_ratio
