-- The rows of both price logs with their typed values, which are null where unreadable.
WITH logs AS (
    SELECT 'raw_daily_prices' AS table_name, * FROM raw_daily_prices
    UNION ALL BY NAME
    SELECT 'raw_weekly_prices' AS table_name, * FROM raw_weekly_prices
)
SELECT table_name, symbol, trade_date, _extracted_at, open, high, low, close, volume,
       CASE WHEN regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND trade_date >= '0001'
            THEN TRY_CAST(trade_date AS DATE) END AS session,
       list_transform([open, high, low, close], lambda text:
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(text) AS DECIMAL(28, 9)) END) AS prices,
       CASE WHEN regexp_full_match(volume, ' *[+-]?\d+ *')
            THEN TRY_CAST(trim(volume) AS BIGINT) END AS shares,
       list_filter([
           {name: 'trade_date', text: trade_date, failed: session IS NULL},
           {name: 'open', text: open, failed: prices[1] IS NULL},
           {name: 'high', text: high, failed: prices[2] IS NULL},
           {name: 'low', text: low, failed: prices[3] IS NULL},
           {name: 'close', text: close, failed: prices[4] IS NULL},
           {name: 'volume', text: volume, failed: shares IS NULL}
       ], lambda cell: cell.failed AND cell.text IS NOT NULL) AS unreadable
FROM logs
