-- uses: staged_prices, staged_companies
SELECT ticker, sector, currency, market_cap
FROM staged_companies SEMI JOIN staged_prices USING (ticker)
