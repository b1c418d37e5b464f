-- uses: price_observations
SELECT *
FROM price_observations
QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY ticker, trade_date)
