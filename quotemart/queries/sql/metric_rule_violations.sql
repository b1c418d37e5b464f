-- Only the two plausibility rules can fail on models that are computed correctly.
-- uses: rolling_windows
SELECT 'daily_returns' AS relation, 'return_plausible' AS rule, ticker, trade_date
FROM rolling_windows WHERE abs(daily_return) >= 0.5
UNION ALL
SELECT 'rolling_windows', 'volatility_plausible', ticker, trade_date
FROM rolling_windows WHERE volatility_30_session_annualized >= 2
