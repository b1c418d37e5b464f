-- One row per stored row and column that it has a value or a JSON null for.
-- uses: landed_records, landed_fields
WITH own AS (
    SELECT * EXCLUDE (fields), unnest(['symbol', 'trade_date', '_extracted_at', '_source_series'])
               AS column_name,
           unnest([symbol, trade_date, _extracted_at::VARCHAR, _source_series]) AS value,
           unnest([-4, -3, -2, -1]) AS place
    FROM landed_records
)
SELECT * FROM own WHERE value IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (field_name, value, place), arg_max_null(value, place) AS value,
       min(place) AS place
FROM landed_fields
WHERE lower(column_name) <> 'symbol'
GROUP BY ALL
