-- uses: staged_prices
WITH tickers AS (
    SELECT ticker, count(*) AS sessions,
           first(ticker) OVER (
               PARTITION BY translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               ORDER BY count(*) DESC, ticker) AS main_ticker
    FROM staged_prices GROUP BY ticker
)
SELECT t.ticker, main_ticker, sessions,
       count(*) FILTER (a.close_price = m.close_price) AS closes_agreeing,
       count(*) FILTER (a.close_price <> m.close_price) AS closes_differing
FROM tickers t
JOIN staged_prices a ON a.ticker = t.ticker
LEFT JOIN staged_prices m ON m.ticker = main_ticker AND m.trade_date = a.trade_date
WHERE t.ticker <> main_ticker
GROUP BY ALL
