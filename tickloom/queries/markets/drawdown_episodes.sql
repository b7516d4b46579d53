-- uses: coin_metrics
WITH days AS (
    SELECT *, coalesce(close_usd < max(close_usd) OVER (
        PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS is_below
    FROM coin_metrics
), peaks AS (
    SELECT coin_id, price_date AS peak_date, close_usd AS peak_usd,
        lead(price_date) OVER (PARTITION BY coin_id ORDER BY price_date) AS recovery_date
    FROM days
    WHERE NOT is_below
)
SELECT p.coin_id, peak_date, first(price_date ORDER BY close_usd, price_date) AS trough_date, recovery_date,
    min(close_usd / peak_usd) - 1 AS depth, count(*) AS n_days
FROM peaks p
JOIN days d ON d.coin_id = p.coin_id AND price_date > peak_date AND price_date < coalesce(recovery_date, 'infinity')
GROUP BY ALL
