-- uses: staged_prices
SELECT md5(ticker || '-' || trade_date) AS daily_price_key, *,
       TIMESTAMPTZ '2026-06-28 12:00:00+00' AS _loaded_at
FROM staged_prices
