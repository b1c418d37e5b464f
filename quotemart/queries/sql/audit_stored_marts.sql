-- Lists the checks that marts built by these statements can fail; the others hold by construction.
-- uses: dim_companies, incremental_merge, ticker_performance, ticker_report, listed_sectors
WITH stored AS (
    SELECT 'dim_companies' AS relation, * FROM dim_companies
    UNION ALL BY NAME SELECT 'fct_daily_prices' AS relation, * FROM incremental_merge
    UNION ALL BY NAME SELECT 'ticker_report' AS relation, * FROM ticker_report
    UNION ALL BY NAME
    SELECT 'ticker_performance' AS relation, ticker_performance.*, fact.close_price AS merged_close
    FROM ticker_performance LEFT JOIN incremental_merge AS fact USING (ticker, trade_date)
), kinds AS (
    SELECT *, relation = 'dim_companies' AS dim, relation = 'fct_daily_prices' AS fact,
           relation = 'ticker_performance' AS perf, relation = 'ticker_report' AS report,
           fact OR perf AS bar, ticker NOT IN (SELECT ticker FROM dim_companies) AS orphan,
           sector NOT IN (FROM listed_sectors) AS unlisted
    FROM stored
), tested AS (
    SELECT *, unnest([
        if((dim OR report) AND company_name IS NULL, 'not_null:company_name', NULL),
        if((dim OR report) AND sector IS NULL, 'not_null:sector', NULL),
        if(dim AND exchange IS NULL, 'not_null:exchange', NULL),
        if(dim AND currency IS NULL, 'not_null:currency', NULL),
        if(dim AND market_cap IS NULL, 'not_null:market_cap', NULL),
        if(dim AND market_cap <= 0, 'market_cap_positive', NULL),
        if(dim AND unlisted, 'accepted:sector', NULL),
        if(bar AND open_price IS NULL, 'not_null:open_price', NULL),
        if(bar AND high_price IS NULL, 'not_null:high_price', NULL),
        if(bar AND low_price IS NULL, 'not_null:low_price', NULL),
        if(NOT dim AND close_price IS NULL, 'not_null:close_price', NULL),
        if(bar AND volume IS NULL, 'not_null:volume', NULL),
        if(bar AND orphan, 'has_company', NULL),
        if(bar AND close_price NOT BETWEEN low_price AND high_price, 'close_in_range', NULL),
        if(fact AND open_price NOT BETWEEN low_price AND high_price, 'open_in_range', NULL),
        if(fact AND high_price < low_price, 'high_not_below_low', NULL),
        if(fact AND trade_date > DATE '2026-06-28', 'date_not_future', NULL),
        if(perf AND trade_date > DATE '2026-06-28', 'check_future_dates', NULL),
        if(merged_close != close_price, 'check_marts_agree', NULL)]) AS check_name
    FROM kinds
)
SELECT relation, check_name, if(check_name = 'accepted:sector', 'warn', 'error') AS severity,
       ticker, trade_date, close_price,
       if(check_name = 'check_marts_agree', merged_close, NULL) AS price_fact_close, _loaded_at
FROM tested WHERE check_name IS NOT NULL
