-- The future raw rows with the columns that are read later on.
-- uses: landed_cells
SELECT record, response_id, table_name, symbol, trade_date, _extracted_at, _source_series,
       max(value) FILTER (column_name = 'open') AS open,
       max(value) FILTER (column_name = 'high') AS high,
       max(value) FILTER (column_name = 'low') AS low,
       max(value) FILTER (column_name = 'close') AS close,
       max(value) FILTER (column_name = 'volume') AS volume,
       max(value) FILTER (column_name = 'Name') AS company_name
FROM landed_cells
GROUP BY ALL
