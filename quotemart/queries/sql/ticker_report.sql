-- uses: ticker_performance, staged_companies
SELECT ticker, company_name, sector, industry, exchange, currency, market_cap, trade_date,
       open_price, high_price, low_price, close_price, volume, daily_return, close_ma_7_session,
       close_ma_30_session, close_ma_50_session, volatility_30_session_annualized,
       golden_cross_flag,
       CASE golden_cross_flag WHEN true THEN 'Uptrend' WHEN false THEN 'Downtrend'
            ELSE 'Insufficient history' END AS trend_label,
       trade_date = latest AS is_latest_session, latest - trade_date AS days_from_latest
FROM (SELECT *, max(trade_date) OVER () AS latest FROM ticker_performance)
JOIN staged_companies USING (ticker)
