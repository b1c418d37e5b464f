-- uses: ticker_performance, lookback_delta
SELECT p.* EXCLUDE (_extracted_at, _loaded_at),
       if(trade_date >= first_change, p._loaded_at, TIMESTAMPTZ '2026-06-25 00:00:00+00')
           AS _loaded_at
FROM ticker_performance p
LEFT JOIN (
    SELECT ticker, min(trade_date) AS first_change
    FROM lookback_delta WHERE action <> 'unchanged' GROUP BY ticker
) USING (ticker)
