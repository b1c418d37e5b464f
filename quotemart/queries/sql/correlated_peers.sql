-- uses: industry_correlations
SELECT ticker,
       row_number() OVER (
           PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer_ticker)::INT AS position,
       * EXCLUDE (ticker)
FROM industry_correlations
QUALIFY position <= 5
