-- uses: consecutive_points
SELECT *, price_usd / previous_usd AS ratio
FROM consecutive_points
WHERE previous_at >= price_at - INTERVAL 2 HOUR AND ratio NOT BETWEEN 0.9 AND 1.1
