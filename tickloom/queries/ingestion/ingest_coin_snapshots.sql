-- uses: scan_raw_coins, flatten_coin_markets
SELECT * FROM scan_raw_coins
UNION ALL
SELECT * FROM flatten_coin_markets WHERE coin_id IN (SELECT coin_id FROM coin_universe)
