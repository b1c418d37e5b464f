-- Decimals go through text on their way to doubles, because that conversion is correctly rounded.
-- uses: staged_prices
SELECT ticker, trade_date,
       lag(trade_date) OVER history AS prev_trade_date,
       date_diff('day', prev_trade_date, trade_date) AS days_since_prev_session,
       open_price, high_price, low_price, close_price,
       lag(close_price) OVER history AS prev_close_price,
       (close_price - prev_close_price)::VARCHAR::DOUBLE
           / nullif(prev_close_price, 0)::VARCHAR::DOUBLE AS daily_return,
       volume, _extracted_at
FROM staged_prices
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
