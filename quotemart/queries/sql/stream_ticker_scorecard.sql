-- uses: rolling_windows, staged_companies
SELECT ticker, company_name, sector, trade_date, close_price, daily_return, close_ma_7_session,
       close_ma_30_session, close_ma_50_session, volatility_30_session_annualized,
       golden_cross_flag,
       CASE golden_cross_flag WHEN true THEN 'Uptrend' WHEN false THEN 'Downtrend'
            ELSE 'Insufficient history' END AS trend_label
FROM rolling_windows LEFT JOIN staged_companies USING (ticker)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
