-- uses: valid_prices
WITH loads AS (
    SELECT coin_id, price_at, loaded_at, max(price_usd) AS price FROM valid_prices GROUP BY ALL
)
SELECT n.coin_id, n.price_at, n.loaded_at, o.loaded_at AS previous_loaded_at, o.price AS old_price_usd,
    n.price AS new_price_usd
FROM loads n ASOF LEFT JOIN loads o ON n.coin_id = o.coin_id AND n.price_at = o.price_at AND n.loaded_at > o.loaded_at
WHERE coalesce(o.price, n.price) <> n.price
