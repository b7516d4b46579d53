-- uses: mirror_pairs
WITH coins AS (
    SELECT a AS coin_id, row_number() OVER (ORDER BY a) AS place FROM (SELECT DISTINCT a FROM mirror_pairs)
)
SELECT a, b, row_index, column_index, corr_30d
FROM coins AS down(a, row_index) CROSS JOIN coins AS across(b, column_index) LEFT JOIN mirror_pairs USING (a, b)
