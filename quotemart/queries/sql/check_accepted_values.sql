-- uses: listed_sectors, staged_companies, ticker_report
WITH unlisted AS (
    SELECT sector, count(*) AS occurrences
    FROM staged_companies WHERE sector NOT IN (FROM listed_sectors) GROUP BY sector
)
SELECT unnest(['staged_companies', 'dim_companies']) AS relation, 'sector' AS column_name,
       sector AS value, occurrences, 'warn' AS severity
FROM unlisted
UNION ALL
SELECT 'ticker_report', 'trend_label', trend_label, count(*), 'error'
FROM ticker_report
WHERE trend_label NOT IN ('Uptrend', 'Downtrend', 'Insufficient history')
GROUP BY trend_label
