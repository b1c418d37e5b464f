-- uses: industry_correlations, staged_prices
WITH RECURSIVE linked AS (
    SELECT ticker, peer_ticker FROM industry_correlations WHERE correlation >= 0.85
), reached (ticker, other) AS (
    SELECT ticker, ticker FROM staged_prices
    UNION
    SELECT r.ticker, l.peer_ticker FROM reached r JOIN linked l ON l.ticker = r.other
)
SELECT ticker, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM linked l WHERE l.ticker = g.ticker) AS links
FROM (SELECT ticker, min(other) AS group_id FROM reached GROUP BY ticker) g
