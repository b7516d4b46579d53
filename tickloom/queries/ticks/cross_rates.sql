-- uses: stage_prices
WITH quoted AS (
    SELECT p.coin_id, p.price_at, p.price_usd, CASE WHEN q.price_at >= p.price_at - INTERVAL 1 HOUR THEN q END AS quote
    FROM (SELECT * FROM stage_prices WHERE coin_id <> 'velquorin') p
    ASOF LEFT JOIN (SELECT price_at, price_usd FROM stage_prices WHERE coin_id = 'velquorin') q
        ON p.price_at >= q.price_at
)
SELECT coin_id, price_at, price_usd, quote.price_at AS quote_at, quote.price_usd AS quote_price_usd,
    price_usd / quote.price_usd AS price_in_quote
FROM quoted
