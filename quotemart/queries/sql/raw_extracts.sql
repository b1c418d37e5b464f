-- The symbol and stamp of every raw row.
SELECT 'raw_daily_prices' AS table_name, symbol, _extracted_at FROM raw_daily_prices
UNION ALL SELECT 'raw_weekly_prices', symbol, _extracted_at FROM raw_weekly_prices
UNION ALL SELECT 'raw_company_overview', symbol, _extracted_at FROM raw_company_overview
