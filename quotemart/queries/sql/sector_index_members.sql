-- uses: staged_prices, company_history
WITH months AS (SELECT DISTINCT ticker, last_day(trade_date) + 1 AS month_start FROM staged_prices)
SELECT sector, currency, month_start, months.ticker,
       market_cap::DOUBLE / sum(market_cap::DOUBLE)
           OVER (PARTITION BY sector, currency, month_start) AS weight
FROM months ASOF JOIN company_history AS known
ON months.ticker = known.ticker AND month_start::TIMESTAMP > timezone('UTC', valid_from)
WHERE market_cap > 0
