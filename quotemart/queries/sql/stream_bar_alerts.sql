-- uses: typed_price_rows
WITH tested AS (
    SELECT symbol, trade_date, _extracted_at, unnest(if(len(unreadable) > 0, ['unreadable'], [
               if(list_count(prices) < 4 OR shares IS NULL, 'missing_value', NULL),
               if(prices[2] < prices[3], 'high_below_low', NULL),
               if(prices[4] < prices[3] OR prices[4] > prices[2], 'close_out_of_range', NULL),
               if(prices[1] < prices[3] OR prices[1] > prices[2], 'open_out_of_range', NULL),
               if(shares < 0, 'negative_volume', NULL),
               if(session > timezone('UTC', _extracted_at)::DATE, 'future_date', NULL)])) AS rule
    FROM typed_price_rows
    WHERE table_name = 'raw_daily_prices'
)
SELECT DISTINCT * FROM tested WHERE rule IS NOT NULL
