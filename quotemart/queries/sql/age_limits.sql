-- The ages in hours beyond which a raw table calls for a warning and for an error.
SELECT *
FROM (VALUES ('raw_daily_prices', 36, 72), ('raw_weekly_prices', 8 * 24, 14 * 24),
             ('raw_company_overview', 35 * 24, 60 * 24)) AS t (table_name, warn_after, error_after)
