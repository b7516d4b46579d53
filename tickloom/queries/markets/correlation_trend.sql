-- uses: coin_correlations
SELECT price_date, count(*) AS n_pairs, count(*) - count(corr_30d) AS n_undefined, avg(corr_30d) AS mean_corr,
    min(corr_30d) AS min_corr, max(corr_30d) AS max_corr, count(*) FILTER (corr_30d >= 0.8) AS n_strong
FROM coin_correlations
GROUP BY price_date
