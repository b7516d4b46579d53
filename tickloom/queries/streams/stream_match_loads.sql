SELECT p.*, count(s.coin_id) AS n_snapshot_rows, min(s._loaded_at::TIMESTAMP) AS snapshot_at
FROM (SELECT coin_id, _loaded_at::TIMESTAMP AS loaded_at, count(*) AS n_price_rows FROM raw_prices GROUP BY ALL) p
LEFT JOIN raw_coins s
    ON s.coin_id = p.coin_id AND s._loaded_at::TIMESTAMP BETWEEN loaded_at AND loaded_at + INTERVAL 10 MINUTE
GROUP BY ALL
