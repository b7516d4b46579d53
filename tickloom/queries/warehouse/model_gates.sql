-- uses: quality_report
-- Each model's size and violations without a gate, and the first earlier model of its chain that has any.
WITH sizes(model, chain, step, n_rows, n_coins) AS (
    SELECT 'stage_prices', 1, 1, count(*), count(DISTINCT coin_id) FROM stage_prices
    UNION ALL SELECT 'candle_fact', 1, 2, count(*), count(DISTINCT coin_id) FROM candle_fact
    UNION ALL SELECT 'coin_metrics', 1, 3, count(*), count(DISTINCT coin_id) FROM coin_metrics
    UNION ALL SELECT 'coin_correlations', 1, 4, count(*) // 2, count(DISTINCT coin_id)
        FROM (SELECT unnest([base_coin_id, quote_coin_id]) AS coin_id FROM coin_correlations)
    UNION ALL SELECT 'stage_coins', 2, 1, count(*), count(DISTINCT coin_id) FROM stage_coins
    UNION ALL SELECT 'coin_dimension', 2, 2, count(*), count(DISTINCT coin_id) FROM coin_dimension
), violations AS (
    SELECT relation AS model, sum(n_violations)::BIGINT AS n_violations FROM quality_report GROUP BY ALL
)
SELECT model, n_rows, n_coins, n_violations,
    arg_min(model, step) FILTER (n_violations > 0) OVER (
        PARTITION BY chain ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS blocked_by
FROM sizes JOIN violations USING (model)
