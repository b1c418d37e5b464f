-- uses: landed_cells
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name
           ORDER BY min((_extracted_at, response_id, trade_date, place)))::INT AS position,
       if(column_name = '_extracted_at', 'timestamp', 'string') AS data_type
FROM landed_cells
GROUP BY table_name, column_name
