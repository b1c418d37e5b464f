-- uses: landed_rows
SELECT * EXCLUDE (record, response_id, table_name, company_name)
FROM landed_rows
WHERE table_name = 'raw_daily_prices'
