SELECT epoch_ms(ts_ms)::DATE AS price_date, sum(copies)::BIGINT AS n_rows_before, count(*) AS n_rows_after,
    count(DISTINCT coin_id) AS n_coins, count(DISTINCT _loaded_at) AS n_loads
FROM (SELECT *, count(*) AS copies FROM raw_prices GROUP BY ALL)
GROUP BY ALL
