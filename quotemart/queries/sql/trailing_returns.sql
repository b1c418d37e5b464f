-- uses: long_price_history
WITH ends AS (
    SELECT ticker, unnest([1, 3, 6, 12, 36, 60, 120]) AS months, max(trade_date) AS end_date,
           arg_max(close_price, trade_date) AS end_close
    FROM long_price_history GROUP BY ticker
)
SELECT ends.*, trade_date AS start_date, close_price AS start_close, feed AS start_feed,
       (end_close - close_price)::DOUBLE / close_price::DOUBLE AS trailing_return
FROM ends ASOF LEFT JOIN long_price_history AS history
ON ends.ticker = history.ticker AND (end_date - to_months(months))::DATE >= trade_date
