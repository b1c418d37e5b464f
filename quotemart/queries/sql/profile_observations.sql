-- One readable profile per ticker and extraction stamp.
-- uses: typed_profile_rows
SELECT * EXCLUDE (unreadable)
FROM typed_profile_rows
WHERE unreadable IS NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, _extracted_at
    ORDER BY company_name DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST,
             exchange DESC NULLS LAST, currency DESC NULLS LAST, market_cap DESC NULLS LAST) = 1
