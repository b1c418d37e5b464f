-- The bars as the earlier of two runs saw them.
-- uses: price_observations
SELECT *
FROM price_observations
WHERE _extracted_at < TIMESTAMPTZ '2026-06-25 00:00:00+00'
QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY ticker, trade_date)
