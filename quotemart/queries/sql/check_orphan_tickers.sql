-- uses: staged_prices, staged_companies
SELECT unnest(['fct_daily_prices', 'ticker_performance']) AS relation, ticker, trade_date
FROM staged_prices ANTI JOIN staged_companies USING (ticker)
