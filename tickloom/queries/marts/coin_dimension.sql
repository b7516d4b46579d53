-- uses: latest_snapshot
SELECT * EXCLUDE (loaded_at), loaded_at AS snapshot_at FROM latest_snapshot
