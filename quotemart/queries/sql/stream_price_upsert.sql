-- uses: fct_daily_prices
SELECT * EXCLUDE (_loaded_at) FROM fct_daily_prices
