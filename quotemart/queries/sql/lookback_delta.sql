-- uses: earlier_bars, staged_prices
WITH compared AS (
    SELECT ticker, trade_date, (SELECT max(trade_date) - 3 FROM earlier_bars) AS cutoff_date,
           CASE WHEN e._extracted_at IS NULL THEN 'insert'
                WHEN (e.open_price, e.high_price, e.low_price, e.close_price, e.volume)
                     IS DISTINCT FROM
                     (n.open_price, n.high_price, n.low_price, n.close_price, n.volume)
                THEN 'update' ELSE 'unchanged' END AS action,
           e.close_price AS stored_close, n.close_price AS new_close
    FROM staged_prices n LEFT JOIN earlier_bars e USING (ticker, trade_date)
)
SELECT * REPLACE (if(trade_date < cutoff_date, 'missed_' || action, action) AS action)
FROM compared
WHERE action <> 'unchanged' OR trade_date >= cutoff_date
