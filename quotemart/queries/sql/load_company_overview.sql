-- uses: landed_cells
SELECT symbol, _extracted_at, _source_series, column_name, value
FROM landed_cells
WHERE table_name = 'raw_company_overview' AND place > 0 AND value IS NOT NULL
