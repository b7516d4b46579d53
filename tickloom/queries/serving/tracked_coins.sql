-- uses: candle_fact
SELECT coin_id, row_number() OVER (ORDER BY coin_id) AS row_no,
    row_number() OVER (ORDER BY coin_id <> 'velquorin', coin_id) = 1 AS is_default
FROM (SELECT DISTINCT coin_id FROM candle_fact)
