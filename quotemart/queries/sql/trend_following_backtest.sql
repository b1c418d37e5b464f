-- uses: rolling_windows
SELECT ticker, count(*) AS sessions, count(*) FILTER (invested) AS sessions_invested,
       product(1 + if(invested, daily_return, 0)) - 1 AS trend_return,
       product(1 + daily_return) - 1 AS hold_return
FROM (SELECT *, lag(golden_cross_flag) OVER (PARTITION BY ticker ORDER BY trade_date) AS invested
      FROM rolling_windows)
WHERE invested IS NOT NULL AND abs(daily_return) < 0.5
GROUP BY ticker
