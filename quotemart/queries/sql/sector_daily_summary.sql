-- uses: ticker_report
SELECT sector, currency, trade_date, count(*) AS tickers,
       count(*) FILTER (trend_label = 'Uptrend') AS uptrend_tickers,
       count(*) FILTER (usable > 0) AS advancers, count(*) FILTER (usable < 0) AS decliners,
       avg(usable) AS mean_return,
       sum(usable * market_cap) FILTER (market_cap > 0)
           / sum(market_cap) FILTER (market_cap > 0 AND usable IS NOT NULL) AS cap_weighted_return,
       median(volatility_30_session_annualized) AS median_volatility
FROM (SELECT *, if(abs(daily_return) < 0.5, daily_return, NULL) AS usable FROM ticker_report)
GROUP BY ALL
