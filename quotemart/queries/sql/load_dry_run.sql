-- uses: load_all_feeds, landed_rows
SELECT table_name, rows_collected AS row_count, symbol AS first_symbol,
       _extracted_at AS first_extracted_at, trade_date AS first_trade_date,
       if(trade_date IS NULL, company_name, close) AS first_value, rows_loaded > 0 AS would_load
FROM load_all_feeds LEFT JOIN landed_rows USING (table_name)
QUALIFY row_number() OVER (
    PARTITION BY table_name ORDER BY _extracted_at, response_id, trade_date) = 1
