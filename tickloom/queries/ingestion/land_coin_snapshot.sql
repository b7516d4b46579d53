-- uses: flatten_coin_markets
SELECT * FROM flatten_coin_markets
