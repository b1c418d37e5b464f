import math
import random
import statistics
from dataclasses import replace
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from quotemart.functions.clock import to_utc
from quotemart.operators import marts
from quotemart.operators.metrics import (
    DAILY_TREND,
    daily_returns,
    rolling_windows,
    with_returns,
    with_trend_metrics,
)
from quotemart.schemas import MA_7, MA_30, MA_50, METRICS, TREND_FLAG, VOLATILITY
from tests.builders import (
    make_bars_df,
    by_date,
    make_companies_df,
    price_history,
    price_row,
    profile_row,
    to_sorted_tuples,
)


def test_returns_span_weekends_and_are_partitioned_by_ticker(spark):
    rows = [
        price_row("AAA", "2026-01-02", 100),
        price_row("AAA", "2026-01-05", 125),
        price_row("BBB", "2026-01-05", 50),
    ]
    returns_df = daily_returns(make_bars_df(spark, rows))
    columns = ("ticker", "prev_close_price", "daily_return", "days_since_prev_session")
    assert to_sorted_tuples(returns_df, *columns) == [
        ("AAA", 100, 0.25, 3),
        ("AAA", None, None, None),
        ("BBB", None, None, None),
    ]


def test_return_is_null_after_zero_close_or_when_either_close_is_null(spark):
    returns_df = daily_returns(
        make_bars_df(spark, price_history("AAA", [10, 0, 5, None, 5]))
    )
    assert by_date(returns_df, "daily_return") == [None, -1, None, None, None]


def test_returns_preserve_nine_decimal_price_precision(spark):
    closes = ["1000000000", "1000000000.000000001"]
    returns_df = daily_returns(make_bars_df(spark, price_history("AAA", closes)))
    assert by_date(returns_df, "daily_return") == [
        None,
        pytest.approx(1e-18, rel=1e-12, abs=0),
    ]


def test_metrics_are_null_until_window_is_full(spark):
    rolling_df = rolling_windows(
        make_bars_df(spark, price_history("AAA", range(101, 201)))
    )
    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(rolling_df, "session_index", *METRICS)
    }
    expected = {
        6: (None, None, None, None, None),
        7: (104, None, None, None, None),
        29: (126, None, None, None, None),
        30: (127, 115.5, None, None, None),
        31: (128, 116.5, None, pytest.approx(0.010606797633), None),
        49: (146, 134.5, None, pytest.approx(0.007914447510), None),
        50: (147, 135.5, 125.5, pytest.approx(0.007796119619), True),
        100: (197, 185.5, 175.5, pytest.approx(0.004125376810), True),
    }
    assert {index: actual[index] for index in expected} == expected


def test_constant_prices_have_zero_volatility_and_no_uptrend(spark):
    rolling_df = rolling_windows(
        make_bars_df(spark, price_history("AAA", ["0.1"] * 50))
    )
    assert to_sorted_tuples(
        rolling_df.where("session_index = 50"), VOLATILITY, TREND_FLAG
    ) == [(0.0, False)]


@pytest.mark.parametrize("digits", [1, 12, 28])
def test_moving_averages_are_exact_at_any_price_magnitude(spark, digits):
    rng = random.Random(digits)
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        closes = [
            (
                None
                if 60 < n < 70 or n % 9 == 0
                else Decimal(rng.randrange(10**digits)).scaleb(-9)
            )
            for n in range(120)
        ]
        closes[90:] = [close and -close for close in closes[90:]]
        rolling_df = rolling_windows(make_bars_df(spark, price_history("AAA", closes)))

        def expected_mean(end: int, length: int):
            values = [
                close
                for close in closes[max(end - length, 0) : end]
                if close is not None
            ]
            if end < length or not values:
                return None
            return (sum(values) / len(values)).quantize(Decimal("1e-9"))

        assert to_sorted_tuples(rolling_df, "session_index", MA_7, MA_30, MA_50) == [
            (end, expected_mean(end, 7), expected_mean(end, 30), expected_mean(end, 50))
            for end in range(1, 121)
        ]


def test_window_lengths_are_configurable(spark):
    spec = replace(
        DAILY_TREND,
        averages={"two": 2, "three": 3},
        fast="two",
        slow="three",
        volatility_length=2,
        periods_per_year=365,
    )
    trend_df = with_trend_metrics(
        with_returns(make_bars_df(spark, price_history("AAA", [2, 4, 3]))), spec
    )
    expected_volatility = statistics.stdev([1, -0.25]) * math.sqrt(365)
    assert to_sorted_tuples(
        trend_df.where("session_index = 3"), "two", "three", TREND_FLAG, VOLATILITY
    ) == [(3.5, 3, True, pytest.approx(expected_volatility))]


def test_price_surrogate_key_is_hash_of_ticker_and_date(spark):
    fact_df = marts.build_price_fact(
        make_bars_df(spark, [price_row("AAA", "2026-01-02", 1)])
    )
    ((key, loaded_at),) = to_sorted_tuples(fact_df, "daily_price_key", "_loaded_at")
    assert key == "24f03e98421d28c6736a760e610b056e"
    assert timedelta(0) <= to_utc() - loaded_at < timedelta(minutes=5)


def test_first_49_sessions_per_ticker_are_labelled_insufficient_history(spark):
    rows = [
        row for symbol in "ABCDEFGH" for row in price_history(symbol, range(1, 101))
    ]
    report_df = marts.ticker_report(
        rolling_windows(make_bars_df(spark, rows)),
        make_companies_df(spark, map(profile_row, "ABCDEFGH")),
    )
    assert to_sorted_tuples(report_df.groupBy("trend_label").count()) == [
        ("Insufficient history", 392),
        ("Uptrend", 408),
    ]


def test_ticker_without_profile_is_excluded_but_sets_latest_date(spark):
    rows = [price_row("AAA", "2026-01-02", 1), price_row("FUND", "2026-01-05", 1)]
    report_df = marts.ticker_report(
        rolling_windows(make_bars_df(spark, rows)),
        make_companies_df(spark, [profile_row("AAA")]),
    )
    assert to_sorted_tuples(
        report_df, "ticker", "is_latest_session", "days_from_latest"
    ) == [("AAA", False, 3)]
