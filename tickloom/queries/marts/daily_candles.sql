-- uses: stage_prices
SELECT coin_id, price_date, prices[1] AS open_usd, list_max(prices) AS high_usd, list_min(prices) AS low_usd,
    prices[-1] AS close_usd, volumes[-1] AS volume_usd, caps[-1] AS market_cap_usd, len(prices) AS n_hourly_points
FROM (
    SELECT coin_id, price_at::DATE AS price_date, list(price_usd ORDER BY price_at) AS prices,
        list(volume_24h_usd ORDER BY price_at) FILTER (volume_24h_usd IS NOT NULL) AS volumes,
        list(market_cap_usd ORDER BY price_at) FILTER (market_cap_usd IS NOT NULL) AS caps
    FROM stage_prices
    GROUP BY ALL
)
