-- uses: staged_prices, daily_returns, rolling_windows, ticker_performance, fct_daily_prices
-- uses: staged_companies, dim_companies, ticker_report
WITH counts AS (
    SELECT 'raw_daily_prices' AS relation,
           count(*) - count(COLUMNS(['symbol', 'trade_date', '_extracted_at']))
    FROM raw_daily_prices
    UNION ALL BY NAME
    SELECT 'raw_weekly_prices' AS relation,
           count(*) - count(COLUMNS(['symbol', 'trade_date', '_extracted_at']))
    FROM raw_weekly_prices
    UNION ALL BY NAME
    SELECT 'raw_company_overview' AS relation,
           count(*) - count(COLUMNS(['symbol', '_extracted_at']))
    FROM raw_company_overview
    UNION ALL BY NAME
    SELECT 'staged_prices' AS relation, count(*) - count(COLUMNS(*)) FROM staged_prices
    UNION ALL BY NAME
    SELECT 'daily_returns' AS relation,
           count(*) - count(COLUMNS(lambda c: NOT regexp_matches(c, 'prev_|daily_return')))
    FROM daily_returns
    UNION ALL BY NAME
    SELECT 'rolling_windows' AS relation,
           count(*) - count(COLUMNS(
               lambda c: NOT regexp_matches(c, 'prev_|_return|_session|_flag')))
    FROM rolling_windows
    UNION ALL BY NAME
    SELECT 'ticker_performance' AS relation,
           count(*) - count(COLUMNS(lambda c: NOT regexp_matches(c, '_return|_session|_flag')))
    FROM ticker_performance
    UNION ALL BY NAME
    SELECT 'fct_daily_prices' AS relation,
           count(*) - count(COLUMNS(* EXCLUDE (_extracted_at, _loaded_at)))
    FROM fct_daily_prices
    UNION ALL BY NAME
    SELECT 'staged_companies' AS relation, count(*) - count(COLUMNS(* EXCLUDE (industry)))
    FROM staged_companies
    UNION ALL BY NAME
    SELECT 'dim_companies' AS relation, count(*) - count(COLUMNS(* EXCLUDE (industry)))
    FROM dim_companies
    UNION ALL BY NAME
    SELECT 'ticker_report' AS relation,
           count(*) - count(COLUMNS(['ticker', 'company_name', 'sector', 'trade_date',
               'close_price', 'trend_label', 'is_latest_session', 'days_from_latest']))
    FROM ticker_report
)
SELECT * FROM counts UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (relation))))
