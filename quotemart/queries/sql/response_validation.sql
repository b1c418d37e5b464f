-- uses: response_verdicts
SELECT DISTINCT response_id, symbol, function, status,
       CASE status WHEN 'not_json' THEN left(body, 200)
                   WHEN 'api_message' THEN doc ->> message
                   WHEN 'missing_key' THEN array_to_string(list_sort(list_distinct(members)), ',')
       END AS detail
FROM response_verdicts
