-- uses: coin_metrics, coin_dimension
WITH places AS (
    SELECT *, 'gainer' AS side, row_number() OVER (PARTITION BY price_date ORDER BY daily_return DESC, coin_id) AS place
    FROM coin_metrics WHERE daily_return > 0
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY price_date ORDER BY daily_return, coin_id)
    FROM coin_metrics WHERE daily_return < 0
)
SELECT price_date, side, place::INT AS place, coin_id, daily_return, symbol, coin_name
FROM places LEFT JOIN coin_dimension USING (coin_id)
WHERE place <= 10
