-- Means are taken in whole billionths, since DuckDB divides decimals as doubles.
-- uses: daily_returns
WITH frames AS (
    SELECT *, row_number() OVER history AS session_index,
           list((close_price * 1000000000)::HUGEINT) OVER (history ROWS 49 PRECEDING) AS closes,
           stddev_samp(daily_return) OVER (history ROWS 29 PRECEDING) AS deviation
    FROM daily_returns
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
), averaged AS (
    SELECT *,
           list_transform([7, 30, 50], lambda n: CASE WHEN session_index >= n THEN
               {total: list_sum(closes[-n:]), n: nullif(list_count(closes[-n:]), 0)} END) AS sums,
           list_transform(sums, lambda s:
               ((sign(s.total) * ((2 * abs(s.total) + s.n) // (2 * s.n)))::DECIMAL(28, 0)
                   * 0.000000001)::DECIMAL(28, 9)) AS means
    FROM frames
)
SELECT ticker, trade_date, session_index, open_price, high_price, low_price, close_price,
       prev_close_price, daily_return, days_since_prev_session,
       means[1] AS close_ma_7_session, means[2] AS close_ma_30_session,
       means[3] AS close_ma_50_session,
       CASE WHEN session_index > 30 THEN deviation * sqrt(252) END
           AS volatility_30_session_annualized,
       means[2] > means[3] AS golden_cross_flag, volume, _extracted_at
FROM averaged
