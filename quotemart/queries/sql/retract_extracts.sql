-- uses: stream_bar_alerts, price_observations, staged_prices
WITH remaining AS (
    SELECT * FROM price_observations
    ANTI JOIN (
        SELECT symbol AS ticker, _extracted_at FROM stream_bar_alerts WHERE rule = 'future_date'
    ) USING (ticker, _extracted_at)
    QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY ticker, trade_date)
)
SELECT md5(ticker || '-' || trade_date) AS daily_price_key, remaining.*,
       if(remaining._extracted_at = stored._extracted_at, TIMESTAMPTZ '2026-06-28 12:00:00+00',
          TIMESTAMPTZ '2026-06-29 00:00:00+00') AS _loaded_at
FROM remaining JOIN staged_prices AS stored USING (ticker, trade_date)
