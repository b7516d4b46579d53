-- uses: stage_prices, snapshots_by_load
SELECT coin_id, count(*) AS n_points, count(ratio) AS n_compared,
    count(*) FILTER (ratio NOT BETWEEN 0.95 AND 1.05) AS n_mismatched,
    min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM (
    SELECT p.coin_id,
        CASE WHEN market_cap_usd > 0 AND circulating_supply > 0
            THEN market_cap_usd / (price_usd * circulating_supply) END AS ratio
    FROM stage_prices p ASOF LEFT JOIN snapshots_by_load s ON p.coin_id = s.coin_id AND p.price_at >= s.loaded_at
)
GROUP BY coin_id
