-- uses: price_observations
WITH marked AS (
    SELECT *, (open_price, high_price, low_price, close_price, volume) AS state,
           state IS DISTINCT FROM lag(state) OVER (
               PARTITION BY ticker, trade_date ORDER BY _extracted_at) AS is_new
    FROM price_observations
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (
                  PARTITION BY ticker, trade_date ORDER BY _extracted_at) AS version
    FROM marked
)
SELECT ticker, trade_date, version, open_price, high_price, low_price, close_price, volume,
       min(_extracted_at) AS valid_from, max(_extracted_at) AS last_seen_at,
       lead(min(_extracted_at)) OVER (PARTITION BY ticker, trade_date ORDER BY version) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY ticker, trade_date, version, open_price, high_price, low_price, close_price, volume
