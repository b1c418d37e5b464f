"""Tests that compare sketch-based estimates with exact results."""

import bisect

import pytest

from quotemart.operators.sketches import profile_price_logs
from quotemart.queries import reporting
from quotemart.queries.sql import statement
from tests.builders import make_raw_prices_df, to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_folder, data_dir) -> str:
    return awkward_folder if request.param == "awkward" else str(data_dir / "sf0.01")


def test_quantiles_are_within_rank_error(spark, folder):
    groups = run_sql(
        f"""SELECT sector, date_trunc('month', trade_date)::DATE AS month,
                   list(daily_return ORDER BY daily_return) AS returns
            FROM ({statement("ticker_report")}) WHERE daily_return IS NOT NULL GROUP BY ALL""",
        folder,
    )
    exact = {
        (row["sector"], row["month"]): row["returns"] for row in groups.to_pylist()
    }
    estimates = to_sorted_tuples(reporting.approx_return_quantiles(spark, folder))
    assert len(estimates) == len(exact)
    for sector, month, count, *quantiles in estimates:
        returns = exact[sector, month]
        assert count == len(returns) and quantiles == sorted(quantiles)
        for probability, value in zip((0.01, 0.05, 0.5, 0.95, 0.99), quantiles):
            min_rank = returns.index(value) + 1
            max_rank = bisect.bisect_right(returns, value)
            tolerance = 0.001 * count + 1
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_distinct_counts_are_within_three_percent(spark, folder):
    exact = run_sql(
        f"""SELECT table_name, period, count(*), count(DISTINCT symbol),
                   count(DISTINCT (symbol, trade_date))
            FROM (SELECT *, unnest([strftime(_extracted_at, '%Y-%m'), 'all']) AS period
                  FROM ({statement("typed_price_rows")}))
            GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    expected = [tuple(row.values()) for row in exact.to_pylist()]
    assert to_sorted_tuples(reporting.approx_raw_log_profile(spark, folder)) == [
        (*row[:3], *(pytest.approx(count, rel=0.03) for count in row[3:]))
        for row in expected
    ]


def test_empty_log_profile_includes_total_row(spark):
    assert to_sorted_tuples(
        profile_price_logs({"log": make_raw_prices_df(spark, [])})
    ) == [("log", "all", 0, 0, 0)]


def test_heavy_hitters_are_symbols_with_at_least_one_percent_of_rows(spark, folder):
    exact = run_sql(
        """SELECT date_trunc('month', _extracted_at)::DATE AS month_start, symbol,
                  (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows,
                  count(*) AS approx_rows
           FROM raw_daily_prices GROUP BY 1, 2 QUALIFY 100 * approx_rows >= month_rows""",
        folder,
    )
    assert_same_rows(reporting.approx_heavy_symbols(spark, folder), exact)
