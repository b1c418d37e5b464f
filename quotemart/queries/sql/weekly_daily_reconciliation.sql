-- uses: staged_weekly_prices, staged_prices
SELECT w.ticker, w.week_start, w.trade_date, count(d.trade_date) AS daily_sessions,
       first(d.open_price ORDER BY d.trade_date) AS daily_open, max(d.high_price) AS daily_high,
       min(d.low_price) AS daily_low, last(d.close_price ORDER BY d.trade_date) AS daily_close,
       TRY_CAST(sum(d.volume) AS BIGINT) AS daily_volume,
       CASE WHEN daily_sessions = 0 THEN 'no_daily'
            WHEN (daily_open, daily_high, daily_low, daily_close, daily_volume) IS DISTINCT FROM
                 first((w.open_price, w.high_price, w.low_price, w.close_price, w.volume))
            THEN 'differ' ELSE 'agree' END AS status
FROM staged_weekly_prices w
LEFT JOIN staged_prices d
       ON d.ticker = w.ticker AND d.trade_date BETWEEN w.week_start AND w.trade_date
GROUP BY w.ticker, w.week_start, w.trade_date
