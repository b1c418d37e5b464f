-- uses: readable_price_rows
SELECT ticker, date_trunc('week', trade_date)::DATE AS week_start, * EXCLUDE (table_name, ticker)
FROM readable_price_rows
WHERE table_name = 'raw_weekly_prices'
QUALIFY row_number() OVER (
    PARTITION BY ticker, week_start
    ORDER BY _extracted_at DESC, trade_date DESC, open_price DESC NULLS LAST,
             high_price DESC NULLS LAST, low_price DESC NULLS LAST, close_price DESC NULLS LAST,
             volume DESC NULLS LAST) = 1
