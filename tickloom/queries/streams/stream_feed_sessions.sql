WITH marked AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY coin_id ORDER BY ts_ms) > 21600000 AS follows_outage FROM raw_prices
)
SELECT coin_id, epoch_ms(min(ts_ms)) AS first_at, epoch_ms(max(ts_ms)) AS last_at, count(*) AS n_rows
FROM (SELECT *, count(*) FILTER (follows_outage) OVER (PARTITION BY coin_id ORDER BY ts_ms) AS session FROM marked)
GROUP BY coin_id, session
