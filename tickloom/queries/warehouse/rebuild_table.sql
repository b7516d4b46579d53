-- uses: coin_metrics
SELECT * FROM coin_metrics
