-- Every delivery of a response with its table, its body if that is an object, and its status.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM api_responses
    LEFT JOIN (VALUES ('TIME_SERIES_DAILY', 'Time Series (Daily)', 'raw_daily_prices'),
                      ('TIME_SERIES_WEEKLY', 'Weekly Time Series', 'raw_weekly_prices'),
                      ('OVERVIEW', 'Name', 'raw_company_overview'))
              AS feeds (function, required_key, table_name) USING (function)
), keyed AS (
    SELECT *, json_keys(doc) AS members FROM parsed
)
SELECT *,
       list_filter(['Error Message', 'Note', 'Information'], lambda k: k IN members)[1] AS message,
       CASE WHEN table_name IS NULL THEN 'unknown_function'
            WHEN http_status IS NULL THEN 'transport_error'
            WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN doc IS NULL THEN 'not_json'
            WHEN message IS NOT NULL THEN 'api_message'
            WHEN len(members) = 0 THEN 'empty'
            WHEN required_key NOT IN members THEN 'missing_key'
            ELSE 'accepted' END AS status
FROM keyed
