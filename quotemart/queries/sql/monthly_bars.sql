-- uses: staged_prices
WITH months AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS sessions,
           arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
           TRY_CAST(sum(volume) AS BIGINT) AS volume
    FROM staged_prices GROUP BY ALL
)
SELECT m.*, (m.close_price - p.close_price) / nullif(p.close_price, 0) AS monthly_return
FROM months m
LEFT JOIN months p ON p.ticker = m.ticker AND p.month_start = m.month_start - INTERVAL 1 MONTH
