-- uses: stage_prices, stage_coins, coin_dimension, candle_fact, coin_metrics, coin_correlations
WITH counts(relation, check_name, n_violations) AS (
    SELECT 'raw_prices', 'not_null_coin_id', count(*) FROM raw_prices WHERE coin_id IS NULL
    UNION ALL SELECT 'raw_prices', 'not_null_price_at', count(*) FROM raw_prices WHERE ts_ms IS NULL
    UNION ALL SELECT 'raw_prices', 'not_null_price_usd', count(*) FROM raw_prices WHERE price_usd IS NULL
    UNION ALL SELECT 'raw_prices', 'positive_price_usd', count(*) FROM raw_prices WHERE price_usd <= 0
    UNION ALL SELECT 'raw_prices', 'unique_key', count(*)
        FROM (SELECT 1 FROM raw_prices GROUP BY coin_id, ts_ms HAVING count(*) > 1)
    UNION ALL SELECT 'stage_prices', 'not_null_coin_id', count(*) FROM stage_prices WHERE coin_id IS NULL
    UNION ALL SELECT 'stage_prices', 'not_null_price_at', count(*) FROM stage_prices WHERE price_at IS NULL
    UNION ALL SELECT 'stage_prices', 'not_null_price_usd', count(*) FROM stage_prices WHERE price_usd IS NULL
    UNION ALL SELECT 'stage_prices', 'positive_price_usd', count(*) FROM stage_prices WHERE price_usd <= 0
    UNION ALL SELECT 'stage_prices', 'unique_key', count(*)
        FROM (SELECT 1 FROM stage_prices GROUP BY coin_id, price_at HAVING count(*) > 1)
    UNION ALL SELECT 'stage_coins', 'not_null_coin_id', count(*) FROM stage_coins WHERE coin_id IS NULL
    UNION ALL SELECT 'stage_coins', 'not_null_symbol', count(*) FROM stage_coins WHERE symbol IS NULL
    UNION ALL SELECT 'coin_dimension', 'not_null_coin_id', count(*) FROM coin_dimension WHERE coin_id IS NULL
    UNION ALL SELECT 'coin_dimension', 'unique_key', count(*)
        FROM (SELECT 1 FROM coin_dimension GROUP BY coin_id HAVING count(*) > 1)
    UNION ALL SELECT 'candle_fact', 'not_null_close_usd', count(*) FROM candle_fact WHERE close_usd IS NULL
    UNION ALL SELECT 'candle_fact', 'positive_close_usd', count(*) FROM candle_fact WHERE close_usd <= 0
    UNION ALL SELECT 'candle_fact', 'positive_high_usd', count(*) FROM candle_fact WHERE high_usd <= 0
    UNION ALL SELECT 'candle_fact', 'positive_low_usd', count(*) FROM candle_fact WHERE low_usd <= 0
    UNION ALL SELECT 'candle_fact', 'high_not_below_low', count(*) FROM candle_fact WHERE high_usd < low_usd
    UNION ALL SELECT 'candle_fact', 'unique_key', count(*)
        FROM (SELECT 1 FROM candle_fact GROUP BY coin_id, price_date HAVING count(*) > 1)
    UNION ALL SELECT 'coin_metrics', 'unique_key', count(*)
        FROM (SELECT 1 FROM coin_metrics GROUP BY coin_id, price_date HAVING count(*) > 1)
    UNION ALL SELECT 'coin_correlations', 'range_corr_30d', count(*) FROM coin_correlations WHERE abs(corr_30d) > 1
    UNION ALL SELECT 'coin_correlations', 'unique_key', count(*)
        FROM (SELECT 1 FROM coin_correlations GROUP BY base_coin_id, quote_coin_id, price_date HAVING count(*) > 1)
)
SELECT *, n_violations = 0 AS passed FROM counts
