-- uses: coin_dimension
SELECT * FROM coin_dimension
