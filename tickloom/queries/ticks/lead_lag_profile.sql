-- uses: period_candles
WITH hours AS (SELECT * FROM period_candles WHERE grain = 'hour'),
moves AS (
    SELECT h.coin_id, h.period_start, ln(h.open_usd / p.open_usd) AS move
    FROM hours h JOIN hours p ON p.coin_id = h.coin_id AND p.period_start = h.period_start - INTERVAL 1 HOUR
),
shifted AS (
    SELECT period_start + to_hours(lag_hours) AS period_start, lag_hours::INTEGER AS lag_hours, move AS leader
    FROM moves, range(-24, 25) AS lags(lag_hours)
    WHERE coin_id = 'velquorin'
),
profile AS (
    SELECT coin_id, lag_hours, count(*) AS n_obs,
        CASE WHEN min(move) < max(move) AND min(leader) < max(leader) THEN corr(move, leader) END AS corr_lagged
    FROM moves JOIN shifted USING (period_start)
    WHERE coin_id <> 'velquorin'
    GROUP BY coin_id, lag_hours
    HAVING count(*) >= 15
)
SELECT *, corr_lagged IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY coin_id ORDER BY round(corr_lagged, 9) DESC NULLS LAST, abs(lag_hours), lag_hours
) AS is_peak
FROM profile
