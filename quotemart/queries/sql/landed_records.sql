-- One row per future raw row, numbered, with its fields as a JSON object.
-- uses: response_verdicts
SELECT row_number() OVER (ORDER BY response_id, trade_date) AS record, *
FROM (
    SELECT response_id, run_id, symbol, function, table_name, _extracted_at,
           required_key AS _source_series, bar.key AS trade_date, bar.value AS fields
    FROM response_verdicts, json_each(doc -> required_key) AS bar
    WHERE status = 'accepted' AND function <> 'OVERVIEW'
    UNION ALL
    SELECT response_id, run_id, symbol, function, table_name, _extracted_at, function, NULL, doc
    FROM response_verdicts
    WHERE status = 'accepted' AND function = 'OVERVIEW'
)
