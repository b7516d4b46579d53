-- uses: mirror_pairs
SELECT a AS coin_id, side,
    row_number() OVER (PARTITION BY a, side ORDER BY direction * round(corr_30d, 9), b)::INT AS place,
    b AS peer_id, corr_30d
FROM mirror_pairs, (VALUES ('closest', -1), ('farthest', 1)) AS sides(side, direction)
WHERE corr_30d IS NOT NULL
QUALIFY place <= 5
