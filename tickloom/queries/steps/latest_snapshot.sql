-- uses: snapshots_by_load
SELECT DISTINCT ON (coin_id) * FROM snapshots_by_load ORDER BY loaded_at DESC NULLS LAST
