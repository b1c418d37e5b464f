-- Every delivery for a known feed, with the number of raw rows that it holds.
-- uses: response_verdicts
SELECT response_id, run_id, symbol, function, table_name, _extracted_at,
       status = 'accepted' AS is_accepted,
       CASE WHEN NOT is_accepted THEN 0 WHEN function = 'OVERVIEW' THEN 1
            ELSE len(list_distinct(json_keys(doc -> required_key))) END AS size
FROM response_verdicts
WHERE table_name IS NOT NULL
