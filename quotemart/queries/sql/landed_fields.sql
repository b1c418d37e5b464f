-- One row per field of each future raw row, with its place in the body and its column name.
-- uses: landed_records
WITH sent AS (
    SELECT * EXCLUDE (fields), unnest(json_keys(fields)) AS field_name,
           unnest(json_extract_string(fields, '$.*')) AS value,
           generate_subscripts(json_keys(fields), 1) AS place
    FROM landed_records
)
SELECT *, nullif(field_name.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g')
                           .regexp_replace('^\p{Nd}+\.[\s\pZ]*', '')
                           .regexp_replace('\W', '_', 'g')
                           .regexp_replace('^(\d)', '_\1'), '') AS column_name
FROM sent
