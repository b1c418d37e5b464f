-- One readable daily row per ticker, session and extraction stamp.
-- uses: readable_price_rows
SELECT * EXCLUDE (table_name)
FROM readable_price_rows
WHERE table_name = 'raw_daily_prices'
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date, _extracted_at
    ORDER BY open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
             close_price DESC NULLS LAST, volume DESC NULLS LAST) = 1
