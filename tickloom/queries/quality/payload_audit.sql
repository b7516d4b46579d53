-- uses: chart_responses, market_responses
WITH responses AS (
    SELECT 'chart' AS kind, _loaded_at, payload, is_readable,
        len(list_distinct(list_transform(lists[1], lambda pair: trunc(pair[1])))) AS n
    FROM chart_responses
    UNION ALL
    SELECT 'market', _loaded_at, payload, is_readable, CASE WHEN is_readable THEN len(entries) END FROM market_responses
)
SELECT kind, _loaded_at,
    CASE WHEN payload IS NULL THEN 'missing' WHEN NOT is_readable THEN 'unreadable' WHEN n > 0
        THEN 'ok' ELSE 'empty' END AS status,
    count(*) AS n_responses, coalesce(sum(n), 0)::BIGINT AS n_rows, max(strlen(payload)) AS max_bytes
FROM responses
GROUP BY ALL
