-- uses: load_weekly_prices
WITH moments AS (
    SELECT symbol, _extracted_at, false AS is_after FROM raw_weekly_prices
    UNION ALL SELECT symbol, _extracted_at, true FROM load_weekly_prices
    UNION ALL SELECT symbol, _extracted_at, true FROM raw_weekly_prices
              WHERE NOT EXISTS (FROM load_weekly_prices)
)
SELECT symbol, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       max(_extracted_at) FILTER (NOT is_after) AS newest_before,
       max(_extracted_at) FILTER (is_after) AS newest_after
FROM moments
GROUP BY symbol
