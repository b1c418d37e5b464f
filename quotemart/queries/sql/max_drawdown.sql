-- uses: staged_prices
WITH falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak,
           (peak - close_price) / peak AS drawdown, count(*) OVER (PARTITION BY ticker) AS sessions
    FROM staged_prices WHERE close_price > 0
), troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, trade_date) = 1
)
SELECT t.ticker, t.sessions, t.drawdown AS max_drawdown,
       min(f.trade_date) FILTER (f.close_price = t.peak) AS peak_date,
       if(t.drawdown > 0, t.trade_date, NULL) AS trough_date,
       min(f.trade_date) FILTER (f.close_price >= t.peak AND f.trade_date > t.trade_date)
           AS recovery_date
FROM troughs t LEFT JOIN falls f ON f.ticker = if(t.drawdown > 0, t.ticker, NULL)
GROUP BY t.ticker, t.sessions, t.drawdown, t.trade_date
