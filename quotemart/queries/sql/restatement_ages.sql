-- uses: price_restatements
SELECT timezone('UTC', restated_at)::DATE - trade_date AS age_days, count(*) AS restatements,
       sum(count(*)) OVER (ORDER BY age_days) / sum(count(*)) OVER () AS share_up_to_age
FROM price_restatements
GROUP BY age_days
