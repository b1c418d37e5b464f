-- Each row folds its ticker's whole history up to it.
-- uses: daily_returns
WITH histories AS (
    SELECT ticker, trade_date,
           list(close_price::DOUBLE) FILTER (close_price IS NOT NULL) OVER history AS closes,
           list(daily_return ** 2) FILTER (daily_return IS NOT NULL) OVER history AS squares
    FROM daily_returns
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date,
       list_reduce(closes, lambda level, x: level + (x - level) * 2 / 31) AS ema_30,
       list_reduce(closes, lambda level, x: level + (x - level) * 2 / 51) AS ema_50,
       sqrt(252 * list_reduce(squares, lambda level, x: 0.94 * level + 0.06 * x)) AS ewma_volatility
FROM histories
