-- uses: snapshots_by_load
WITH days AS (
    SELECT DISTINCT ON (coin_id, snapshot_date) coin_id, loaded_at::DATE AS snapshot_date, market_cap_rank,
        circulating_supply
    FROM snapshots_by_load
    WHERE coin_id IS NOT NULL AND loaded_at IS NOT NULL
    ORDER BY loaded_at DESC
)
SELECT t.*,
    CASE WHEN t.market_cap_rank > 0 AND e.market_cap_rank > 0 THEN e.market_cap_rank - t.market_cap_rank END
        AS ranks_gained,
    CASE WHEN t.circulating_supply > 0 AND e.circulating_supply > 0
        THEN t.circulating_supply / e.circulating_supply - 1
    END AS supply_growth
FROM days t LEFT JOIN days e ON e.coin_id = t.coin_id AND e.snapshot_date = t.snapshot_date - 7
