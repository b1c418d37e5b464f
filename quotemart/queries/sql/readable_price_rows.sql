-- The readable rows of both price logs under their staged names.
-- uses: typed_price_rows
SELECT table_name, symbol AS ticker, session AS trade_date, prices[1] AS open_price,
       prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price,
       shares AS volume, _extracted_at
FROM typed_price_rows
WHERE len(unreadable) = 0
