SELECT coin_id, ts_ms, count(*) AS n_rows FROM raw_prices GROUP BY coin_id, ts_ms HAVING n_rows > 1
