import random
import statistics

import pytest

from quotemart.operators.calendar import find_missing_sessions
from quotemart.operators.medians import exact_median
from quotemart.operators.metrics import daily_returns
from quotemart.operators.rollups import monthly_bars
from quotemart.operators.smoothing import exponential_trend
from quotemart.operators.trends import max_drawdown, adjust_for_splits
from quotemart.sources.inputs import literal_rows
from tests.builders import (
    make_bars_df,
    by_date,
    day,
    price_history,
    price_row,
    to_sorted_tuples,
    weekdays,
)


@pytest.mark.parametrize("accuracy", [5, 50, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        str(size): [rng.random() for _ in range(size)]
        for size in (*range(1, 60), 30_000)
    }
    groups[None] = [float(rng.randrange(3)) for _ in range(5_000)]
    groups["split"] = [0.0] * 500 + [1.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = literal_rows(spark, rows, "key string, value double").repartition(7)
    medians = dict(to_sorted_tuples(exact_median(df, ["key"], "value", accuracy)))
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_session_gap_spans_market_closures_and_off_calendar_bars(spark):
    monday, tuesday, _, thursday, friday, next_monday, next_tuesday = weekdays(7)
    market_days = (monday, tuesday, thursday, friday, next_monday, next_tuesday)
    rows = [price_row(symbol, date, 1) for symbol in "ABC" for date in market_days]
    rows += [
        price_row("GAP", date, None)
        for date in (monday, day("2026-01-10"), next_tuesday)
    ]
    rows.append(price_row("NEW", next_tuesday, 1))
    assert to_sorted_tuples(find_missing_sessions(make_bars_df(spark, rows))) == [
        ("GAP", tuesday, next_monday, 4)
    ]


def test_split_detection_bounds_are_inclusive(spark):
    closes = {
        "EDGE": [22, 10],
        "OUT": ["22.000000001", 10],
        "REVERSE": [1, 9, 3],
        "ZERO": [0, 0],
    }
    rows = [
        row
        for symbol, prices in closes.items()
        for row in price_history(symbol, prices)
    ]
    adjusted_df = adjust_for_splits(daily_returns(make_bars_df(spark, rows)))
    assert by_date(adjusted_df, "split_ratio") == [1, 2, 1, 1, 1, 0.1, 3, 1, 1]
    reverse_split_df = adjusted_df.where("ticker = 'REVERSE'")
    assert by_date(reverse_split_df, "adjusted_close") == pytest.approx([10 / 3, 3, 3])


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    dates = weekdays(8)
    rows = price_history("AAA", [10, 10, 5, 0, 9, 10, 20, 10]) + price_history(
        "UP", [1, 1, 2]
    )
    rows += price_history("TENTH", [3, "2.7", 10, 9])
    assert to_sorted_tuples(max_drawdown(make_bars_df(spark, rows))) == [
        ("AAA", 7, 0.5, dates[0], dates[2], dates[5]),
        ("TENTH", 4, pytest.approx(0.1), dates[0], dates[1], dates[2]),
        ("UP", 3, 0.0, None, None, None),
    ]


def test_ema_starts_at_first_value_and_forward_fills_nulls(spark):
    returns_df = daily_returns(
        make_bars_df(spark, price_history("AAA", [None, 31, None, 62]))
    )
    assert by_date(exponential_trend(returns_df), "ema_30") == [
        None,
        31,
        31,
        pytest.approx(33),
    ]
    assert by_date(exponential_trend(returns_df), "ewma_volatility") == [None] * 4


def test_monthly_return_is_null_after_missing_month(spark):
    dates = ("2026-01-30", "2026-02-02", "2026-02-03", "2026-04-01")
    rows = [
        price_row("AAA", date, close) for date, close in zip(dates, (10, 15, None, 30))
    ]
    monthly_df = monthly_bars(make_bars_df(spark, rows))
    assert [
        row[1] for row in to_sorted_tuples(monthly_df, "month_start", "monthly_return")
    ] == [None, 0.5, None]
