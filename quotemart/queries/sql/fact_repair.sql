-- uses: incremental_merge, fct_daily_prices, lookback_delta
WITH missed AS (SELECT ticker, trade_date FROM lookback_delta WHERE action LIKE 'missed%')
SELECT * FROM incremental_merge ANTI JOIN missed USING (ticker, trade_date)
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '2026-06-29 00:00:00+00' AS _loaded_at)
FROM fct_daily_prices SEMI JOIN missed USING (ticker, trade_date)
