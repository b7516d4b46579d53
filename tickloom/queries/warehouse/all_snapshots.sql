-- uses: scan_raw_coins, flatten_coin_markets
-- The landed snapshots and every entry of the pending pages.
SELECT * FROM scan_raw_coins UNION ALL SELECT * FROM flatten_coin_markets
