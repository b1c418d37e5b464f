-- Every ordered pair of peers, by brute force.
-- uses: usable_returns, staged_companies
WITH members AS (SELECT * FROM usable_returns JOIN staged_companies USING (ticker))
SELECT a.ticker, b.ticker AS peer_ticker, industry, count(*) AS shared_sessions,
       corr(a.daily_return, b.daily_return) AS correlation
FROM members a JOIN members b USING (industry, trade_date)
WHERE a.ticker <> b.ticker
GROUP BY ALL
HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return)
   AND min(b.daily_return) < max(b.daily_return)
