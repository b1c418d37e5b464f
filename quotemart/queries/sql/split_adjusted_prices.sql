-- uses: daily_returns
WITH ratios AS (
    SELECT *, coalesce(list_max(list_transform([2, 3, 4, 5, 10], lambda k: CASE
               WHEN open_price <= 0 OR prev_close_price <= 0 THEN NULL
               WHEN prev_close_price BETWEEN 0.9 * k * open_price AND 1.1 * k * open_price THEN k
               WHEN open_price BETWEEN 0.9 * k * prev_close_price AND 1.1 * k * prev_close_price
               THEN 1 / k END)), 1) AS split_ratio
    FROM daily_returns
)
SELECT ticker, trade_date, close_price, split_ratio,
       coalesce(product(split_ratio) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment_factor,
       close_price / adjustment_factor AS adjusted_close,
       close_price * split_ratio / nullif(prev_close_price, 0) - 1 AS adjusted_return
FROM ratios
