-- uses: response_sizes
SELECT table_name, symbol, count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (NOT is_accepted) AS rejected, sum(size)::BIGINT AS rows_landed,
       max(_extracted_at) FILTER (size > 0) AS newest_extracted_at
FROM (SELECT DISTINCT * FROM response_sizes)
GROUP BY ALL
