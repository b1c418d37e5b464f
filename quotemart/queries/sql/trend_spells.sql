-- uses: rolling_windows
WITH marked AS (
    SELECT *, trade_date = max(trade_date) OVER (PARTITION BY ticker) AS is_last,
           session_index - row_number() OVER (
               PARTITION BY ticker, golden_cross_flag ORDER BY trade_date) AS spell
    FROM rolling_windows
)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date,
       if(golden_cross_flag, 'Uptrend', 'Downtrend') AS trend_label, count(*) AS sessions,
       first(close_price ORDER BY trade_date) AS start_close,
       last(close_price ORDER BY trade_date) AS end_close,
       (end_close - start_close) / nullif(start_close, 0) AS spell_return,
       bool_or(is_last) AS is_open
FROM marked
WHERE golden_cross_flag IS NOT NULL
GROUP BY ticker, golden_cross_flag, spell
