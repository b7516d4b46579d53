-- uses: type_prices
SELECT loaded_at, count(*) AS n_rows, count(DISTINCT coin_id) AS n_coins,
    count(*) - count(*) FILTER (isfinite(price_usd) AND price_usd > 0) AS n_invalid_rows,
    count(*) FILTER (price_at::DATE < loaded_at::DATE - 3) AS n_late_rows,
    count(DISTINCT (coin_id, price_at)) FILTER (loaded_at = first_load) AS n_new_points,
    count(DISTINCT (coin_id, price_at)) FILTER (loaded_at > first_load) AS n_reloaded_points
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY coin_id, price_at) AS first_load FROM type_prices)
GROUP BY loaded_at
