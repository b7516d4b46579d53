-- Each price response with whether it is readable, and its three lists if it is.
WITH lists AS (
    SELECT *,
        [json_extract(body, '$.prices'), json_extract(body, '$.market_caps'), json_extract(body, '$.total_volumes')]
            AS lists
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM chart_payloads)
), checked AS (
    SELECT *, coalesce(json_type(body) = 'OBJECT' AND list_bool_and(list_transform(lists, lambda list:
        CASE coalesce(json_type(list), 'NULL')
            WHEN 'NULL' THEN true
            WHEN 'ARRAY' THEN json_array_length(list) = len(list_filter(json_extract(list, '$[*]'), lambda pair:
                json_array_length(pair) = 2
                AND json_type(pair, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND json_type(pair, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')))
            ELSE false
        END)), false) AS is_readable
    FROM lists
)
SELECT coin_id, _loaded_at, payload, is_readable,
    CASE WHEN is_readable THEN list_transform(lists, lambda list: try_cast(list AS DOUBLE[][])) END AS lists
FROM checked
