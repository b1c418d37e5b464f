-- uses: staged_prices, company_history
SELECT b.ticker, trade_date, close_price, version AS profile_version,
       valid_from AS profile_valid_from, company_name, sector, currency, market_cap
FROM staged_prices b
ASOF LEFT JOIN company_history h
  ON b.ticker = h.ticker AND (b.trade_date + 1)::TIMESTAMP > timezone('UTC', h.valid_from)
