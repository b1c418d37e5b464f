-- uses: landed_cells, load_all_feeds
WITH given AS (
    SELECT 'raw_daily_prices' AS table_name, count(*) AS rows_before, count(COLUMNS(*))
    FROM raw_daily_prices
    UNION ALL BY NAME
    SELECT 'raw_weekly_prices' AS table_name, count(*) AS rows_before, count(COLUMNS(*))
    FROM raw_weekly_prices
    UNION ALL BY NAME
    SELECT 'raw_company_overview' AS table_name, count(*) AS rows_before, count(COLUMNS(*))
    FROM raw_company_overview
), counts AS (
    SELECT table_name, column_name, false AS is_added, filled
    FROM given UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, rows_before))))
    UNION ALL
    SELECT table_name, column_name, true, count(value) FROM landed_cells GROUP BY ALL
)
SELECT table_name, first(column_name ORDER BY is_added) AS column_name,
       bool_and(is_added) AS is_new, rows_before, rows_before + rows_collected AS rows_after,
       sum(if(is_added, 0, filled))::BIGINT AS non_null_before,
       sum(filled)::BIGINT AS non_null_after
FROM counts JOIN given USING (table_name) JOIN load_all_feeds USING (table_name)
GROUP BY table_name, lower(counts.column_name), rows_before, rows_collected
