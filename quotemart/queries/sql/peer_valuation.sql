-- uses: staged_companies
WITH cells AS (
    FROM raw_company_overview
    UNPIVOT (text FOR metric IN (COLUMNS(* EXCLUDE (symbol, _extracted_at))))
), figures AS (
    SELECT ticker, metric, industry, max(TRY_CAST(trim(text) AS DECIMAL(28, 9))) AS value
    FROM staged_companies AS company
    JOIN cells ON symbol = ticker AND cells._extracted_at = company._extracted_at
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND metric IN (
        'PERatio', 'ForwardPE', 'PEGRatio', 'PriceToBook', 'PriceToSales', 'DividendYield',
        'PayoutRatio', 'ProfitMargin', 'OperatingMargin', 'ReturnOnAssets', 'ReturnOnEquity',
        'RevenueGrowth', 'EarningsGrowth')
    GROUP BY ALL HAVING value IS NOT NULL
)
SELECT *, count(*) OVER peer AS peers, median(value::DOUBLE) OVER peer AS peer_median,
       (rank() OVER (peer ORDER BY value) - 1 + count(*) OVER (peer ORDER BY value)) / 2 / peers
           AS percentile
FROM figures WHERE industry IS NOT NULL
WINDOW peer AS (PARTITION BY metric, industry)
UNION ALL BY NAME
FROM figures WHERE industry IS NULL
