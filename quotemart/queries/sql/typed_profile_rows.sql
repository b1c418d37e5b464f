-- The rows of the profile log under their staged names.
SELECT symbol AS ticker, Name AS company_name, Sector AS sector, Industry AS industry,
       Exchange AS exchange, Currency AS currency,
       CASE WHEN regexp_full_match(MarketCapitalization,
                                   ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(MarketCapitalization) AS DECIMAL(28, 9)) END AS market_cap,
       _extracted_at,
       CASE WHEN market_cap IS NULL THEN MarketCapitalization END AS unreadable
FROM raw_company_overview
