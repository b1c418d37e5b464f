SELECT symbol, _extracted_at, count(DISTINCT trade_date) AS sessions,
       list_min(map_values(histogram(trade_date)))::BIGINT AS times_loaded
FROM raw_daily_prices
GROUP BY ALL
HAVING times_loaded > 1
