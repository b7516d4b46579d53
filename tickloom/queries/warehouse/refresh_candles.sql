-- uses: unreplaced_rows, lookback_slice
SELECT * FROM unreplaced_rows UNION ALL SELECT * FROM lookback_slice
