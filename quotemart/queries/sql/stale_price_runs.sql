-- uses: staged_prices
SELECT ticker, close_price, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) AS sessions, count(*) FILTER (volume > 0) AS sessions_with_volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
                - row_number() OVER (PARTITION BY ticker, close_price ORDER BY trade_date) AS run
      FROM staged_prices)
WHERE close_price IS NOT NULL
GROUP BY ticker, close_price, run
HAVING sessions >= 5
