SELECT _loaded_at,
    CASE WHEN price_usd IS NULL THEN 'null_price' WHEN NOT isfinite(price_usd) THEN 'not_finite'
        WHEN price_usd <= 0 THEN 'not_positive' ELSE 'accepted'
    END AS outcome,
    count(*) AS n_rows, count(DISTINCT coin_id) AS n_coins
FROM raw_prices
GROUP BY ALL
