-- The facts hold the staged bars unchanged, so one failing bar fails in each relation named.
-- uses: staged_prices, staged_companies
WITH broken (relations, rule, ticker, trade_date) AS (
    SELECT ['staged_prices', 'fct_daily_prices'], 'high_not_below_low', ticker, trade_date
    FROM staged_prices WHERE high_price < low_price
    UNION ALL
    SELECT ['staged_prices', 'fct_daily_prices', 'ticker_performance'], 'close_in_range',
           ticker, trade_date
    FROM staged_prices WHERE close_price < low_price OR close_price > high_price
    UNION ALL
    SELECT ['fct_daily_prices'], 'open_in_range', ticker, trade_date
    FROM staged_prices WHERE open_price < low_price OR open_price > high_price
    UNION ALL
    SELECT ['fct_daily_prices'], 'date_not_future', ticker, trade_date
    FROM staged_prices WHERE trade_date > DATE '2026-06-28'
    UNION ALL
    SELECT ['staged_prices'], 'volume_not_negative', ticker, trade_date
    FROM staged_prices WHERE volume < 0
    UNION ALL
    SELECT ['staged_companies', 'dim_companies'], 'market_cap_positive', ticker, NULL
    FROM staged_companies WHERE market_cap <= 0
)
SELECT unnest(relations) AS relation, rule, ticker, trade_date FROM broken
