-- uses: consecutive_points
SELECT coin_id, min(price_at) AS first_at, max(price_at) AS last_at, price_usd, count(*) AS n_points,
    bool_or(is_newest) AS is_ongoing
FROM (
    SELECT *, sum((price_usd IS DISTINCT FROM previous_usd)::INT) OVER (PARTITION BY coin_id ORDER BY price_at) AS stretch,
        price_at = max(price_at) OVER (PARTITION BY coin_id) AS is_newest
    FROM consecutive_points
)
GROUP BY coin_id, stretch, price_usd
HAVING n_points >= 6
