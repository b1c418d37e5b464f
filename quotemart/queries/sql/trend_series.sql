-- uses: ticker_report
SELECT ticker, sector, trade_date, days_from_latest, close_price, close_ma_30_session,
       close_ma_50_session, volatility_30_session_annualized, trend_label
FROM ticker_report
WHERE days_from_latest <= 30 AND sector IN ('TECHNOLOGY', 'FINANCIAL SERVICES', 'HEALTHCARE')
