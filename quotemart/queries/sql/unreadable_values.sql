-- uses: typed_price_rows, typed_profile_rows
SELECT table_name, symbol, trade_date, _extracted_at, cell.name AS column_name,
       cell.text AS raw_value
FROM (SELECT *, unnest(unreadable) AS cell FROM typed_price_rows)
UNION ALL
SELECT 'raw_company_overview', ticker, NULL, _extracted_at, 'MarketCapitalization', unreadable
FROM typed_profile_rows
WHERE unreadable IS NOT NULL
