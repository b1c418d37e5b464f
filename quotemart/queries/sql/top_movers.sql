-- uses: ticker_report
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY trade_date, daily_return > 0
                          ORDER BY abs(daily_return) DESC, ticker)::INT AS position,
       ticker, company_name, sector, close_price, daily_return
FROM ticker_report
WHERE abs(daily_return) < 0.5 AND daily_return <> 0
QUALIFY position <= 10
