-- uses: staged_prices, daily_returns, rolling_windows, ticker_performance, fct_daily_prices
-- uses: staged_companies, dim_companies, ticker_report
WITH sessions AS (
    SELECT 'staged_prices' AS relation, ticker, trade_date FROM staged_prices
    UNION ALL SELECT 'daily_returns', ticker, trade_date FROM daily_returns
    UNION ALL SELECT 'rolling_windows', ticker, trade_date FROM rolling_windows
    UNION ALL SELECT 'fct_daily_prices', ticker, trade_date FROM fct_daily_prices
    UNION ALL SELECT 'ticker_performance', ticker, trade_date FROM ticker_performance
    UNION ALL SELECT 'ticker_report', ticker, trade_date FROM ticker_report
), keyed (relation, key_columns, key_1, key_2) AS (
    SELECT relation, 'ticker,trade_date', ticker, trade_date::VARCHAR FROM sessions
    UNION ALL SELECT 'raw_daily_prices', 'symbol,trade_date', symbol, trade_date
              FROM raw_daily_prices
    UNION ALL SELECT 'raw_weekly_prices', 'symbol,trade_date', symbol, trade_date
              FROM raw_weekly_prices
    UNION ALL SELECT 'raw_company_overview', 'symbol', symbol, NULL FROM raw_company_overview
    UNION ALL SELECT 'staged_companies', 'ticker', ticker, NULL FROM staged_companies
    UNION ALL SELECT 'dim_companies', 'ticker', ticker, NULL FROM dim_companies
    UNION ALL SELECT 'fct_daily_prices', 'daily_price_key', daily_price_key, NULL
              FROM fct_daily_prices
)
SELECT *, count(*) AS occurrences FROM keyed GROUP BY ALL HAVING count(*) > 1
