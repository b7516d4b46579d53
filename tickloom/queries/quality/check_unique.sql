-- uses: coin_dimension
SELECT symbol, count(*) AS n_rows FROM coin_dimension WHERE symbol IS NOT NULL GROUP BY symbol HAVING n_rows > 1
