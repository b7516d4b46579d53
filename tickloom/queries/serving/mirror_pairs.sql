-- uses: latest_correlations
SELECT unnest([base_coin_id, quote_coin_id]) AS a, unnest([quote_coin_id, base_coin_id]) AS b, corr_30d
FROM latest_correlations
