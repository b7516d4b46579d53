-- uses: coin_metrics, market_index
SELECT coin_id, price_date, n_obs, CASE WHEN market_moves THEN CASE WHEN coin_moves THEN slope ELSE 0 END END AS beta,
    CASE WHEN market_moves AND coin_moves THEN pearson END AS corr_market
FROM (
    SELECT *, count(*) OVER recent AS n_obs,
        regr_slope(daily_return, market_return) OVER recent AS slope,
        corr(daily_return, market_return) OVER recent AS pearson,
        min(market_return) OVER recent < max(market_return) OVER recent AS market_moves,
        min(daily_return) OVER recent < max(daily_return) OVER recent AS coin_moves
    FROM coin_metrics JOIN market_index USING (price_date)
    WHERE daily_return IS NOT NULL
    WINDOW recent AS (PARTITION BY coin_id ORDER BY price_date ROWS 29 PRECEDING)
)
WHERE n_obs >= 15
