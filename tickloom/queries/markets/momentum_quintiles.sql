-- uses: coin_metrics
WITH sorted AS (
    SELECT t.price_date, t.close_usd / e.close_usd - 1 AS momentum, n.daily_return AS next_return,
        row_number() OVER (PARTITION BY t.price_date ORDER BY momentum, t.coin_id) - 1 AS number,
        count(*) OVER (PARTITION BY t.price_date) AS size
    FROM coin_metrics t
    JOIN coin_metrics e ON e.coin_id = t.coin_id AND e.price_date = t.price_date - 7
    LEFT JOIN coin_metrics n ON n.coin_id = t.coin_id AND n.price_date = t.price_date + 1
)
SELECT price_date, (1 + 5 * number // size)::INT AS quintile, count(*) AS n_coins, avg(momentum) AS mean_momentum,
    count(next_return) AS n_followed, avg(next_return) AS mean_next_return
FROM sorted
WHERE size >= 5
GROUP BY ALL
