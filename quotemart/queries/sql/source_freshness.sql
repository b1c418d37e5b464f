-- uses: raw_extracts, age_limits
SELECT table_name, max(_extracted_at) AS newest_extracted_at,
       (epoch_us(TIMESTAMPTZ '2026-06-28 12:00:00+00') - epoch_us(newest_extracted_at)) / 3.6e9
           AS age_hours,
       CASE WHEN age_hours <= warn_after THEN 'pass' WHEN age_hours <= error_after THEN 'warn'
            ELSE 'error' END AS status
FROM age_limits LEFT JOIN raw_extracts USING (table_name)
GROUP BY table_name, warn_after, error_after
