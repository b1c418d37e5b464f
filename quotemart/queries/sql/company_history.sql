-- uses: profile_observations
WITH changes AS (
    SELECT *, (company_name, sector, industry, exchange, currency, market_cap) AS state
    FROM profile_observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticker ORDER BY _extracted_at)
)
SELECT ticker, row_number() OVER history AS version, company_name, sector, industry, exchange,
       currency, market_cap, _extracted_at AS valid_from,
       lead(_extracted_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY ticker ORDER BY _extracted_at)
