-- uses: market_responses
WITH entries AS (
    SELECT *, list_transform(
        json_extract(entry, ['$.market_cap_rank', '$.circulating_supply', '$.total_supply', '$.ath']),
        lambda field: CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN field::DOUBLE END
    ) AS numbers
    FROM (SELECT _loaded_at, unnest(entries) AS entry FROM market_responses WHERE is_readable)
)
SELECT entry ->> 'id' AS coin_id, entry ->> 'symbol' AS symbol, entry ->> 'name' AS name,
    CASE WHEN numbers[1] = floor(numbers[1]) THEN try_cast(numbers[1] AS BIGINT) END AS market_cap_rank,
    numbers[2] AS circulating_supply, numbers[3] AS total_supply, numbers[4] AS ath,
    entry ->> 'ath_date' AS ath_date, _loaded_at
FROM entries
