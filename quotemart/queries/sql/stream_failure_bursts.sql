-- uses: response_verdicts
WITH failed AS (
    SELECT DISTINCT run_id, response_id, _extracted_at, status
    FROM response_verdicts WHERE status <> 'accepted'
), marked AS (
    SELECT *, _extracted_at > INTERVAL 5 SECOND + lag(_extracted_at) OVER (
                  PARTITION BY run_id ORDER BY _extracted_at) AS is_first
    FROM failed
)
SELECT run_id, min(_extracted_at) AS first_at, max(_extracted_at) AS last_at, count(*) AS failures,
       count(*) FILTER (status = 'api_message') AS refusals
FROM (SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY run_id ORDER BY _extracted_at) burst
      FROM marked)
GROUP BY run_id, burst
HAVING count(*) > 1
