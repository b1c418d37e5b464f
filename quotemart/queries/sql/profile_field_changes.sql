WITH cells AS (
    SELECT symbol, _extracted_at, field_name, max(text) AS new_value
    FROM raw_company_overview UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (COLUMNS(* EXCLUDE (symbol, _extracted_at, _source_series))))
    GROUP BY ALL
)
SELECT symbol, _extracted_at, field_name,
       lag(_extracted_at) OVER history AS previous_extracted_at,
       lag(new_value) OVER history AS old_value, new_value
FROM cells
WINDOW history AS (PARTITION BY symbol, field_name ORDER BY _extracted_at)
QUALIFY previous_extracted_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
