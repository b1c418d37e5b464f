-- uses: daily_returns, rolling_windows, ticker_performance, ticker_report
SELECT 'daily_returns' AS relation, 'return_plausible' AS rule, 'warn' AS severity,
       count(daily_return) AS rows_in_scope,
       count(*) FILTER (abs(daily_return) >= 0.5) AS failures
FROM daily_returns
UNION ALL
SELECT 'daily_returns', 'dates_advance', 'warn', count(prev_trade_date),
       count(*) FILTER (prev_trade_date >= trade_date)
FROM daily_returns
UNION ALL
SELECT 'rolling_windows', 'ma_30_in_bounds', 'error', count(close_ma_30_session),
       count(*) FILTER (close_ma_30_session < lowest OR close_ma_30_session > highest)
FROM (SELECT *, min(close_price) OVER () AS lowest, max(close_price) OVER () AS highest
      FROM rolling_windows)
UNION ALL
SELECT unnest(['rolling_windows', 'ticker_performance']), 'volatility_not_negative', 'error',
       count(volatility_30_session_annualized),
       count(*) FILTER (volatility_30_session_annualized < 0)
FROM rolling_windows
UNION ALL
SELECT 'rolling_windows', 'volatility_plausible', 'warn', count(volatility_30_session_annualized),
       count(*) FILTER (volatility_30_session_annualized >= 2)
FROM rolling_windows
UNION ALL
SELECT 'rolling_windows', 'ma_30_warmup', 'error', count(*), count(close_ma_30_session)
FROM rolling_windows WHERE session_index < 30
UNION ALL
SELECT 'rolling_windows', 'ma_50_warmup', 'error', count(*), count(close_ma_50_session)
FROM rolling_windows WHERE session_index < 50
UNION ALL
SELECT 'ticker_performance', 'flag_matches', 'error', count(golden_cross_flag),
       count(*) FILTER (golden_cross_flag <> (close_ma_30_session > close_ma_50_session))
FROM ticker_performance
UNION ALL
SELECT 'ticker_performance', 'flag_warmup', 'error', count(*), count(golden_cross_flag)
FROM ticker_performance WHERE close_ma_50_session IS NULL
UNION ALL
SELECT 'ticker_report', 'latest_is_zero', 'error', count(*), count(*) FILTER (days_from_latest <> 0)
FROM ticker_report WHERE is_latest_session
UNION ALL
SELECT 'ticker_report', 'label_matches', 'error', count(*),
       count(*) FILTER (trend_label <> 'Insufficient history')
FROM ticker_report WHERE golden_cross_flag IS NULL
