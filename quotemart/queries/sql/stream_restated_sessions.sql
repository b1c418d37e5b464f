-- uses: readable_price_rows
SELECT ticker, trade_date, count(DISTINCT close_price) AS distinct_closes,
       first(close_price ORDER BY _extracted_at, close_price DESC) AS first_close,
       last(close_price ORDER BY _extracted_at, close_price) AS latest_close,
       min(close_price) AS lowest_close, max(close_price) AS highest_close,
       max(_extracted_at) AS latest_extracted_at
FROM readable_price_rows
WHERE table_name = 'raw_daily_prices' AND close_price IS NOT NULL
GROUP BY ALL
HAVING distinct_closes > 1
