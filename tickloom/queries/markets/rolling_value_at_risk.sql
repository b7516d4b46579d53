-- uses: coin_metrics
SELECT coin_id, price_date, daily_return, len(history) AS n_obs, history[(n_obs + 19) // 20] AS var_95,
    list_avg(history[:(n_obs + 19) // 20]) AS shortfall_95, daily_return < var_95 AS is_breach
FROM (
    SELECT *, list_sort(list(daily_return) OVER (
        PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING
    )) AS history
    FROM coin_metrics
    WHERE daily_return IS NOT NULL
)
WHERE n_obs >= 15
