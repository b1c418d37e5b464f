-- The returns that can be believed as market moves.
-- uses: daily_returns
SELECT ticker, trade_date, daily_return FROM daily_returns WHERE abs(daily_return) < 0.5
