-- uses: price_observations
SELECT n.ticker, n.trade_date, n._extracted_at AS restated_at,
       o._extracted_at AS previous_extracted_at,
       concat_ws(',', if(o.open_price IS DISTINCT FROM n.open_price, 'open', NULL),
                      if(o.high_price IS DISTINCT FROM n.high_price, 'high', NULL),
                      if(o.low_price IS DISTINCT FROM n.low_price, 'low', NULL),
                      if(o.close_price IS DISTINCT FROM n.close_price, 'close', NULL),
                      if(o.volume IS DISTINCT FROM n.volume, 'volume', NULL)) AS changed_fields,
       o.close_price AS old_close, n.close_price AS new_close, o.volume AS old_volume,
       n.volume AS new_volume
FROM price_observations n
ASOF JOIN price_observations o
  ON n.ticker = o.ticker AND n.trade_date = o.trade_date AND n._extracted_at > o._extracted_at
WHERE changed_fields <> ''
