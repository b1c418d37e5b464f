-- One percent of a normal distribution lies more than 2.326 deviations below its mean.
-- uses: ticker_report
SELECT sector, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS observations,
       count(*) FILTER (daily_return < -2.3263478740408408 * volatility / sqrt(252)) AS breaches,
       breaches / observations AS breach_rate
FROM (SELECT *, lag(volatility_30_session_annualized)
                    OVER (PARTITION BY ticker ORDER BY trade_date) AS volatility
      FROM ticker_report)
WHERE volatility IS NOT NULL AND abs(daily_return) < 0.5
GROUP BY sector, month_start
