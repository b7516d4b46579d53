-- uses: consecutive_points
SELECT coin_id, previous_at AS gap_start, price_at AS gap_end, epoch_ms(price_at) - epoch_ms(previous_at) AS gap_ms,
    previous_at >= (SELECT max(_loaded_at::TIMESTAMP) - INTERVAL 90 DAY FROM raw_prices) AS can_refetch
FROM consecutive_points
WHERE gap_ms > 7200000
