-- uses: coin_metrics
WITH histories AS (
    SELECT coin_id, price_date, list(close_usd) OVER so_far AS closes,
        list(daily_log_return ** 2) FILTER (change IS NOT NULL) OVER so_far AS squares,
        list(greatest(change, 0)) FILTER (change IS NOT NULL) OVER so_far AS gains,
        list(greatest(-change, 0)) FILTER (change IS NOT NULL) OVER so_far AS losses
    FROM (SELECT *, close_usd - lag(close_usd) OVER (PARTITION BY coin_id ORDER BY price_date) AS change
        FROM coin_metrics)
    WINDOW so_far AS (PARTITION BY coin_id ORDER BY price_date)
), smoothed AS (
    SELECT coin_id, price_date,
        list_reduce(closes, lambda s, v: s + 2 / 13 * (v - s)) AS ema_12,
        list_reduce(closes, lambda s, v: s + 2 / 27 * (v - s)) AS ema_26,
        sqrt(365 * list_reduce(squares, lambda s, v: s + 0.06 * (v - s))) AS ewma_volatility_ann,
        list_reduce(gains, lambda s, v: s + (v - s) / 14) AS gain,
        list_reduce(losses, lambda s, v: s + (v - s) / 14) AS loss
    FROM histories
)
SELECT * EXCLUDE (gain, loss), 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM smoothed
