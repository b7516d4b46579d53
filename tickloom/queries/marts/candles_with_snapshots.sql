-- uses: candle_fact, snapshots_by_load
SELECT c.coin_id, price_date, close_usd, loaded_at AS snapshot_at, symbol, market_cap_rank, ath_usd,
    close_usd * total_supply AS diluted_cap_usd, CASE WHEN ath_usd > 0 THEN close_usd / ath_usd - 1 END AS from_ath
FROM candle_fact c
ASOF LEFT JOIN snapshots_by_load s ON c.coin_id = s.coin_id AND (price_date + 1)::TIMESTAMP > loaded_at
