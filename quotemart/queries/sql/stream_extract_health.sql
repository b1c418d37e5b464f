-- uses: response_verdicts
SELECT time_bucket(INTERVAL 1 HOUR, _extracted_at, 'UTC') AS hour_start, function,
       count(*) AS calls, count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'api_message') AS refused,
       count(*) FILTER (status IN ('transport_error', 'http_error')) AS transport_failures,
       calls - accepted - refused - transport_failures AS other_rejects,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT ON (response_id) * FROM response_verdicts)
GROUP BY hour_start, function
