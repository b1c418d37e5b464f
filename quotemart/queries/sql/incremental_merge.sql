-- uses: earlier_bars, staged_prices
WITH written AS (
    SELECT *, TIMESTAMPTZ '2026-06-25 00:00:00+00' AS _loaded_at FROM earlier_bars
    UNION ALL
    SELECT *, TIMESTAMPTZ '2026-06-28 12:00:00+00' FROM staged_prices
    WHERE coalesce(trade_date >= (SELECT max(trade_date) - 3 FROM earlier_bars), true)
)
SELECT md5(ticker || '-' || trade_date) AS daily_price_key, *
FROM written
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY ticker, trade_date)
