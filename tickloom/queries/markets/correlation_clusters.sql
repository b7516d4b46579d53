-- uses: mirror_pairs
WITH RECURSIVE reached(coin_id, other) AS (
    SELECT a, a FROM mirror_pairs
    UNION
    SELECT coin_id, b FROM reached JOIN mirror_pairs ON a = other AND corr_30d >= 0.7
)
SELECT coin_id, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM mirror_pairs WHERE a = coin_id AND corr_30d >= 0.7) AS n_links
FROM reached
GROUP BY coin_id
