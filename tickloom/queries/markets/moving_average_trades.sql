-- uses: coin_metrics
WITH days AS (
    SELECT *, ma_7d - ma_30d > 1e-9 * ma_30d AS is_bullish,
        row_number() OVER (PARTITION BY coin_id ORDER BY price_date) AS n,
        count(*) OVER (PARTITION BY coin_id) AS last_n
    FROM coin_metrics
), turns AS (
    SELECT *, lead(n) OVER (PARTITION BY coin_id ORDER BY n) AS next_turn
    FROM (SELECT * FROM days QUALIFY is_bullish <> lag(is_bullish, 1, false) OVER (PARTITION BY coin_id ORDER BY n))
)
SELECT t.coin_id, t.price_date AS entry_date, t.close_usd AS entry_usd, x.price_date AS exit_date,
    x.close_usd AS exit_usd,
    next_turn IS NULL AS is_open, x.close_usd / t.close_usd - 1 AS trade_return,
    coalesce(next_turn, t.last_n + 1) - t.n AS n_days
FROM turns t JOIN days x ON x.coin_id = t.coin_id AND x.n = coalesce(next_turn, t.last_n)
WHERE t.is_bullish
