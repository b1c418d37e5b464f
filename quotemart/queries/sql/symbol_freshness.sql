-- uses: raw_extracts, age_limits
WITH expected AS (
    SELECT *, TIMESTAMPTZ '2026-06-28 12:00:00+00' AS clock
    FROM (SELECT symbol FROM raw_extracts UNION SELECT symbol FROM api_responses), age_limits
)
SELECT symbol, table_name, count(DISTINCT _extracted_at) AS extracts,
       max(_extracted_at) AS newest_extracted_at,
       CASE WHEN extracts = 0 THEN 'missing'
            WHEN newest_extracted_at < clock - to_hours(error_after) THEN 'error'
            WHEN newest_extracted_at < clock - to_hours(warn_after) THEN 'warn'
            ELSE 'pass' END AS status
FROM expected LEFT JOIN raw_extracts USING (symbol, table_name)
GROUP BY symbol, table_name, clock, warn_after, error_after
