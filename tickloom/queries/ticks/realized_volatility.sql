-- uses: consecutive_points
SELECT coin_id, price_at::DATE AS price_date, count(*) AS n_points,
    sqrt(365 * sum(ln(price_usd / previous_usd) ** 2) FILTER (previous_at::DATE = price_at::DATE)) AS realized_vol_ann,
    ln(max(price_usd) / min(price_usd)) * sqrt(365 / (4 * ln(2))) AS range_vol_ann
FROM consecutive_points
GROUP BY coin_id, price_date
HAVING n_points >= 20
