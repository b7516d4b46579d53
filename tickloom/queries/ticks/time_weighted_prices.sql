-- uses: stage_prices
SELECT coin_id, price_date, sum(price_usd * held) / sum(held) AS twap_usd, sum(held)::BIGINT AS covered_ms
FROM (
    SELECT *, price_at::DATE AS price_date,
        epoch_ms(coalesce(lead(price_at) OVER (PARTITION BY coin_id, price_date ORDER BY price_at), price_date + 1))
            - epoch_ms(price_at) AS held
    FROM stage_prices
)
GROUP BY ALL
