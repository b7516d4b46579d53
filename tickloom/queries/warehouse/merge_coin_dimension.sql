-- uses: coin_dimension, merged = coin_dimension with all_snapshots as raw_coins
SELECT m.*,
    CASE WHEN d.snapshot_at IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM d THEN 'updated' ELSE 'kept' END AS action
FROM merged m LEFT JOIN coin_dimension d ON d.coin_id IS NOT DISTINCT FROM m.coin_id
