-- uses: snapshots_by_load
WITH marked AS (
    SELECT *, row_number() OVER loads = 1 OR symbol IS DISTINCT FROM lag(symbol) OVER loads
        OR coin_name IS DISTINCT FROM lag(coin_name) OVER loads
        OR total_supply IS DISTINCT FROM lag(total_supply) OVER loads AS starts
    FROM snapshots_by_load
    WHERE coin_id IS NOT NULL AND loaded_at IS NOT NULL
    WINDOW loads AS (PARTITION BY coin_id ORDER BY loaded_at)
), versions AS (
    SELECT coin_id, row_number() OVER loads AS version_no, symbol, coin_name, total_supply,
        loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to
    FROM marked
    WHERE starts
    WINDOW loads AS (PARTITION BY coin_id ORDER BY loaded_at)
)
SELECT v.*, valid_to IS NULL AS is_current, count(*) AS n_snapshots
FROM versions v
JOIN marked m ON m.coin_id = v.coin_id AND loaded_at >= valid_from AND loaded_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
