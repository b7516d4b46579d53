-- uses: stage_prices
WITH hours AS (
    SELECT coin_id,
        unnest(generate_series(date_trunc('hour', min(price_at)), max(price_at), INTERVAL 1 HOUR)) AS hour_at
    FROM stage_prices
    GROUP BY coin_id
), sourced AS MATERIALIZED (
    SELECT h.coin_id, hour_at, price_usd, price_at AS source_at
    FROM hours h ASOF JOIN stage_prices p ON h.coin_id = p.coin_id AND hour_at >= price_at
)
SELECT *, source_at <= hour_at - INTERVAL 1 HOUR AS is_carried FROM sourced WHERE source_at > hour_at - INTERVAL 24 HOUR
