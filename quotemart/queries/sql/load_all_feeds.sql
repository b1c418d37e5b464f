-- uses: response_sizes
SELECT table_name, count(size) AS responses, count(*) FILTER (is_accepted) AS accepted,
       responses - accepted AS rejected, coalesce(sum(size), 0)::BIGINT AS rows_collected,
       if(min(rows_collected) OVER () > 0, rows_collected, 0) AS rows_loaded
FROM (SELECT unnest(['raw_daily_prices', 'raw_weekly_prices', 'raw_company_overview']) table_name)
LEFT JOIN response_sizes USING (table_name)
GROUP BY table_name
