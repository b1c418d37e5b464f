-- uses: check_not_null, check_unique_keys, check_accepted_values, check_orphan_tickers
-- uses: check_price_rules, check_metric_rules, check_session_gaps, check_volatility_warmup
WITH listed (check_name, severity, relations) AS (
    VALUES
    ('unique:ticker', 'error', ['staged_companies', 'dim_companies']),
    ('unique:daily_price_key', 'error', ['fct_daily_prices']),
    ('unique:ticker,trade_date', 'error', ['staged_prices', 'daily_returns', 'rolling_windows',
        'fct_daily_prices', 'ticker_performance', 'ticker_report']),
    ('accepted:sector', 'warn', ['staged_companies', 'dim_companies']),
    ('accepted:trend_label', 'error', ['ticker_report']),
    ('has_company', 'error', ['fct_daily_prices', 'ticker_performance']),
    ('high_not_below_low', 'error', ['staged_prices', 'fct_daily_prices']),
    ('close_in_range', 'error', ['staged_prices', 'fct_daily_prices', 'ticker_performance']),
    ('open_in_range', 'error', ['fct_daily_prices']),
    ('date_not_future', 'error', ['fct_daily_prices']),
    ('volume_not_negative', 'error', ['staged_prices']),
    ('market_cap_positive', 'error', ['staged_companies', 'dim_companies']),
    ('check_session_gaps', 'warn', ['rolling_windows']),
    ('check_volatility_warmup', 'error', ['rolling_windows']),
    ('check_marts_agree', 'error', ['ticker_performance']),
    ('check_future_dates', 'error', ['ticker_performance'])
), violations (relation, check_name) AS (
    SELECT relation, 'unique:' || key_columns FROM check_unique_keys
    UNION ALL SELECT relation, 'accepted:' || column_name FROM check_accepted_values
    UNION ALL SELECT relation, 'has_company' FROM check_orphan_tickers
    UNION ALL SELECT relation, rule FROM check_price_rules
    UNION ALL SELECT 'rolling_windows', 'check_session_gaps' FROM check_session_gaps
    UNION ALL SELECT 'rolling_windows', 'check_volatility_warmup' FROM check_volatility_warmup
    UNION ALL SELECT 'ticker_performance', 'check_future_dates'
              FROM (SELECT trade_date FROM fct_daily_prices
                    UNION ALL SELECT trade_date FROM ticker_performance)
              WHERE trade_date > DATE '2026-06-28'
), counted AS (
    SELECT relation, check_name, severity, count(violations.relation) AS failures
    FROM (SELECT *, unnest(relations) AS relation FROM listed)
    LEFT JOIN violations USING (relation, check_name)
    GROUP BY ALL
    UNION ALL SELECT relation, 'not_null:' || column_name, 'error', failures FROM check_not_null
    UNION ALL SELECT relation, rule, severity, failures FROM check_metric_rules
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted
