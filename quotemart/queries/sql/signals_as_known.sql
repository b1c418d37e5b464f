-- Every extract is paired with everything that was known at its time.
-- uses: price_observations, rolling_windows
WITH known AS (
    SELECT e.ticker, e._extracted_at, o.trade_date,
           arg_max_null(o.close_price, o._extracted_at) AS close_price
    FROM (SELECT DISTINCT ticker, _extracted_at FROM price_observations) e
    JOIN price_observations o ON o.ticker = e.ticker AND o._extracted_at <= e._extracted_at
    GROUP BY ALL
), aged AS (
    SELECT *, (close_price * 1000000000)::HUGEINT AS billionths,
           row_number() OVER backwards AS age,
           (close_price - lead(close_price) OVER backwards)
               / nullif(lead(close_price) OVER backwards, 0) AS daily_return
    FROM known
    WINDOW backwards AS (PARTITION BY ticker, _extracted_at ORDER BY trade_date DESC)
), summed AS (
    SELECT ticker, _extracted_at, max(trade_date) AS trade_date, count(*) AS session_index,
           max(close_price) FILTER (age = 1) AS close_price,
           stddev_samp(daily_return) FILTER (age <= 30) AS deviation,
           [{total: sum(billionths) FILTER (age <= 30), n: count(billionths) FILTER (age <= 30)},
            {total: sum(billionths) FILTER (age <= 50), n: count(billionths) FILTER (age <= 50)}]
               AS sums
    FROM aged GROUP BY ticker, _extracted_at
), averaged AS (
    SELECT *, list_transform(sums, lambda s:
               ((sign(s.total) * ((2 * abs(s.total) + s.n) // nullif(2 * s.n, 0)))::DECIMAL(28, 0)
                   * 0.000000001)::DECIMAL(28, 9)) AS means
    FROM summed
), signals AS (
    SELECT ticker, _extracted_at, trade_date, session_index, close_price,
           if(session_index >= 30, means[1], NULL) AS close_ma_30_session,
           if(session_index >= 50, means[2], NULL) AS close_ma_50_session,
           if(session_index > 30, deviation * sqrt(252), NULL) AS volatility_30_session_annualized,
           close_ma_30_session > close_ma_50_session AS golden_cross_flag
    FROM averaged
)
SELECT s.*, r.golden_cross_flag AS final_flag,
       s.golden_cross_flag IS DISTINCT FROM r.golden_cross_flag AS revised
FROM signals s JOIN rolling_windows r USING (ticker, trade_date)
