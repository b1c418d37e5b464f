-- uses: rolling_windows
SELECT ticker, trade_date, if(golden_cross_flag, 'golden', 'death') AS direction, close_price,
       close_ma_30_session, close_ma_50_session,
       (lead(close_price, 5) OVER history - close_price) / nullif(close_price, 0)
           AS return_5_sessions,
       (lead(close_price, 20) OVER history - close_price) / nullif(close_price, 0)
           AS return_20_sessions
FROM rolling_windows
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY golden_cross_flag <> lag(golden_cross_flag) OVER history
