-- uses: stage_prices
WITH bucketed AS (
    SELECT coin_id, price_at,
        (200 * (ms - min(ms) OVER coin) // (max(ms) OVER coin - min(ms) OVER coin + 1))::INT AS bucket, price_usd
    FROM (SELECT *, epoch_ms(price_at) AS ms FROM stage_prices)
    WINDOW coin AS (PARTITION BY coin_id)
)
SELECT * FROM bucketed
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY coin_id, bucket ORDER BY price_at),
    row_number() OVER (PARTITION BY coin_id, bucket ORDER BY price_at DESC),
    row_number() OVER (PARTITION BY coin_id, bucket ORDER BY price_usd, price_at),
    row_number() OVER (PARTITION BY coin_id, bucket ORDER BY price_usd DESC, price_at)
)
