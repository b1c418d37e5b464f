-- uses: staged_prices, staged_weekly_prices
SELECT ticker, trade_date, close_price, 'daily' AS feed FROM staged_prices WHERE close_price > 0
UNION ALL
SELECT ticker, trade_date, close_price, 'weekly'
FROM staged_weekly_prices AS week
WHERE close_price > 0 AND NOT EXISTS (
    FROM staged_prices AS day
    WHERE day.ticker = week.ticker AND day.close_price > 0 AND day.trade_date <= week.trade_date)
