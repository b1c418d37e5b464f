-- uses: sector_index_members, split_adjusted_prices
WITH members AS (SELECT *, {s: sector, c: currency} AS basket FROM sector_index_members),
bars AS (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM split_adjusted_prices),
days AS (
    SELECT DISTINCT basket, month_start, trade_date
    FROM members JOIN bars USING (ticker, month_start)
), grown AS (
    SELECT basket, days.month_start, days.trade_date, members.ticker, weight,
           coalesce(product(1 + adjusted_return), 1) AS growth
    FROM days JOIN members USING (basket, month_start)
    LEFT JOIN bars ON bars.ticker = members.ticker AND bars.month_start = days.month_start
        AND bars.trade_date <= days.trade_date AND abs(adjusted_return) < 0.5
    GROUP BY ALL
), means AS (
    SELECT basket, month_start, trade_date, count(*) AS constituents, sum(weight * growth) AS growth
    FROM grown GROUP BY ALL
), months AS (
    SELECT basket, month_start, coalesce(product(arg_max(growth, trade_date)) OVER (
        PARTITION BY basket ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS before
    FROM means GROUP BY basket, month_start
)
SELECT basket.s AS sector, basket.c AS currency, trade_date, constituents,
       100 * before * growth AS index_level
FROM means JOIN months USING (basket, month_start)
