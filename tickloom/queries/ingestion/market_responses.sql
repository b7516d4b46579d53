-- Each page of metadata with its entries, and whether they are all objects.
SELECT *,
    coalesce(len(list_filter(entries, lambda entry: json_type(entry) = 'OBJECT')) = len(entries), false) AS is_readable
FROM (
    SELECT *, CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS entries
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM market_payloads)
)
