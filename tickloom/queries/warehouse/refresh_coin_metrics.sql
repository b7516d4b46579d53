-- uses: coin_metrics, touched_days
SELECT m.*,
    EXISTS (SELECT 1 FROM touched_days t WHERE t.coin_id = m.coin_id AND t.price_date <= m.price_date) AS refreshed
FROM coin_metrics m
