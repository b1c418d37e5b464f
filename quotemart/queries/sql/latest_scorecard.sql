-- uses: ticker_report
SELECT ticker, company_name, sector, trade_date, close_price, daily_return,
       volatility_30_session_annualized, trend_label
FROM ticker_report
WHERE is_latest_session
