-- Means are taken in whole billionths, since DuckDB divides decimals as doubles.
-- uses: staged_weekly_prices
WITH returns AS (
    SELECT *, row_number() OVER history AS week_index,
           (close_price - lag(close_price) OVER history)
               / nullif(lag(close_price) OVER history, 0) AS weekly_return,
           list((close_price * 1000000000)::HUGEINT) OVER (history ROWS 39 PRECEDING) AS closes
    FROM staged_weekly_prices
    WINDOW history AS (PARTITION BY ticker ORDER BY week_start)
), averaged AS (
    SELECT *,
           list_transform([10, 40], lambda n: CASE WHEN week_index >= n THEN
               {total: list_sum(closes[-n:]), n: nullif(list_count(closes[-n:]), 0)} END) AS sums,
           list_transform(sums, lambda s:
               ((sign(s.total) * ((2 * abs(s.total) + s.n) // (2 * s.n)))::DECIMAL(28, 0)
                   * 0.000000001)::DECIMAL(28, 9)) AS means
    FROM returns
)
SELECT ticker, week_start, week_index, close_price, weekly_return, means[1] AS close_ma_10_week,
       means[2] AS close_ma_40_week,
       CASE WHEN week_index > 52 THEN sqrt(52) * stddev_samp(weekly_return)
           OVER (PARTITION BY ticker ORDER BY week_start ROWS 51 PRECEDING)
       END AS volatility_52_week,
       means[1] > means[2] AS long_trend_flag
FROM averaged
