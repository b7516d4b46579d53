-- uses: chart_responses
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS response FROM chart_responses WHERE is_readable
), pairs AS (
    SELECT response, coin_id, _loaded_at, series, unnest(lists[series]) AS pair,
        generate_subscripts(lists[series], 1) AS place
    FROM numbered, range(1, 4) AS each(series)
), last_pairs AS (
    SELECT response, coin_id, _loaded_at, series, trunc(pair[1])::BIGINT AS ts_ms, pair[2] AS value
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY response, series, ts_ms ORDER BY place DESC) = 1
)
SELECT p.coin_id, p.ts_ms, p.value AS price_usd, c.value AS market_cap_usd, v.value AS volume_24h_usd, p._loaded_at
FROM last_pairs p
LEFT JOIN last_pairs c ON c.response = p.response AND c.ts_ms = p.ts_ms AND c.series = 2
LEFT JOIN last_pairs v ON v.response = p.response AND v.ts_ms = p.ts_ms AND v.series = 3
WHERE p.series = 1
