-- uses: staged_prices
WITH covered AS (
    SELECT s.ticker, d.trade_date, p.ticker IS NOT NULL AS has_bar
    FROM (SELECT ticker, min(trade_date) AS opens, max(trade_date) AS closes
          FROM staged_prices GROUP BY ticker) s
    JOIN (SELECT DISTINCT trade_date FROM staged_prices) d
      ON d.trade_date BETWEEN s.opens AND s.closes
    LEFT JOIN staged_prices p ON p.ticker = s.ticker AND p.trade_date = d.trade_date
), market_days AS (
    SELECT * FROM covered QUALIFY avg(has_bar::INT) OVER (PARTITION BY trade_date) > 0.5
)
SELECT ticker, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
       count(*) AS sessions_missing
FROM (SELECT *, sum(has_bar::INT) OVER (PARTITION BY ticker ORDER BY trade_date) AS hole
      FROM market_days)
WHERE NOT has_bar
GROUP BY ticker, hole
