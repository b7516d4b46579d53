-- uses: pair_returns
-- Each paired return with the size and the correlation of its window.
SELECT *, count(*) OVER recent AS n_obs,
    CASE WHEN min(base_return) OVER recent < max(base_return) OVER recent
        AND min(quote_return) OVER recent < max(quote_return) OVER recent
        THEN greatest(-1, least(1, corr(base_return, quote_return) OVER recent))
    END AS corr_30d
FROM pair_returns
WINDOW recent AS (PARTITION BY base_coin_id, quote_coin_id ORDER BY price_date ROWS 29 PRECEDING)
