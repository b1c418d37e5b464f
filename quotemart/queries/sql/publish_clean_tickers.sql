-- uses: ticker_report, held_back_tickers
SELECT * REPLACE (trade_date = max(trade_date) OVER () AS is_latest_session,
                  max(trade_date) OVER () - trade_date AS days_from_latest)
FROM ticker_report ANTI JOIN held_back_tickers USING (ticker)
