-- uses: usable_returns
SELECT ticker, count(*) AS observations,
       CASE WHEN min(market) = max(market) THEN NULL
            WHEN min(daily_return) = max(daily_return) THEN 0
            ELSE covar_pop(daily_return, market) / nullif(var_pop(market), 0) END AS beta,
       avg(daily_return) - beta * avg(market) AS alpha,
       CASE WHEN min(market) < max(market) AND min(daily_return) < max(daily_return)
            THEN corr(daily_return, market) ** 2 END AS r_squared
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market FROM usable_returns)
GROUP BY ticker
HAVING count(*) >= 60
