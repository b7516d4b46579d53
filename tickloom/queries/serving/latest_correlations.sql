-- uses: coin_correlations
SELECT * FROM coin_correlations QUALIFY price_date = max(price_date) OVER ()
