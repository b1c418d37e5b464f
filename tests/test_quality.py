from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from quotemart.operators.metrics import with_metrics
from quotemart.operators.models import PERFORMANCE, PRICE_FACT, build_models
from quotemart.quality.checks import RowRule, accepted_values, run_checks, unique
from quotemart.quality.freshness import table_freshness
from quotemart.quality.suite import SESSION_GAPS, build_full_suite, with_prechecks
from quotemart.schemas import MA_30, MA_50, TREND_FLAG, VOLATILITY
from quotemart.sources.feeds import DAILY, OVERVIEW, WEEKLY
from quotemart.sources.inputs import literal_rows
from quotemart.sources.scratch import materialize
from tests.builders import (
    DEFAULT_EXTRACTED_AT,
    make_bars_df,
    make_companies_df,
    day,
    price_history,
    price_row,
    profile_row,
    make_raw_prices_df,
    make_raw_profiles_df,
    to_sorted_tuples,
)

SUITE = build_full_suite(today=day("2026-06-01"))

# Synthetic bad data. Each entry is applied to a copy of a valid row, skipping absent columns.
INVALID_ROW_OVERRIDES = [
    {},
    {
        "high_price": 0,
        "volume": -1,
        "market_cap": 0,
        "sector": "Other",
        "trend_label": "Up",
    },
    {"close_price": 100, "daily_return": -0.5, "prev_trade_date": day("2027-01-01")},
    {"session_index": 29, MA_30: 10**6, VOLATILITY: 2.0, "days_since_prev_session": 6},
    {VOLATILITY: -1.0, TREND_FLAG: False, "days_from_latest": 1},
    {VOLATILITY: None, MA_50: None},
    {TREND_FLAG: None},
]


@pytest.fixture(scope="module")
def sound(spark):
    prices = price_history("AAA", range(100, 160))
    profiles = [profile_row("AAA")]
    bars_df = materialize(with_metrics(make_bars_df(spark, prices)), "bars")
    return build_models(bars_df, make_companies_df(spark, profiles)) | {
        DAILY.table: make_raw_prices_df(spark, prices),
        WEEKLY.table: make_raw_prices_df(spark, prices),
        OVERVIEW.table: make_raw_profiles_df(spark, profiles),
    }


def test_suite_has_113_distinct_checks_including_six_warnings():
    assert len({(check.relation, check.name) for check in SUITE}) == 113
    assert Counter(check.severity for check in SUITE) == {"error": 107, "warn": 6}


def test_all_checks_pass_on_valid_data(sound):
    assert to_sorted_tuples(run_checks(SUITE, sound).groupBy("status").count()) == [
        ("pass", 113)
    ]


def test_nulls_are_ignored_except_in_composite_unique_keys(spark):
    rows = [(None, None), (None, None), ("x", 1), ("x", -1)]
    relations = {"t": literal_rows(spark, rows, "a string, b int")}
    assert to_sorted_tuples(
        RowRule("t", "positive", "b > 0").violations(relations)
    ) == [("x", -1)]
    assert (
        to_sorted_tuples(
            RowRule("t", "scoped", "b > 0", "a = 'y'").violations(relations)
        )
        == []
    )
    assert to_sorted_tuples(accepted_values("t", "a", ["y"]).violations(relations)) == [
        ("x", 2)
    ]
    assert to_sorted_tuples(unique("t", "a").violations(relations)) == [("x", 2)]
    assert to_sorted_tuples(unique("t", "a", "b").violations(relations)) == [
        (None, None, 2)
    ]


def test_prechecks_are_skipped_for_unclustered_relation():
    fact_checks = [check for check in SUITE if check.relation == PRICE_FACT]
    assert (
        with_prechecks(fact_checks, scattered=[PRICE_FACT])
        == fact_checks
        != with_prechecks(fact_checks)
    )


def test_session_gap_check_allows_five_days_but_not_six(spark):
    rows = [
        price_row("AAA", date, 1) for date in ("2026-01-01", "2026-01-06", "2026-01-12")
    ]
    gaps_df = SESSION_GAPS.violations(
        {SESSION_GAPS.relation: with_metrics(make_bars_df(spark, rows))}
    )
    assert to_sorted_tuples(gaps_df, "days_since_prev_session") == [(6,)]


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (timedelta(hours=-1), "pass"),
        (timedelta(hours=36), "pass"),
        (timedelta(hours=36, microseconds=1), "warn"),
        (timedelta(hours=72), "warn"),
        (timedelta(hours=73), "error"),
    ],
)
def test_freshness_thresholds_are_exclusive_and_empty_table_is_an_error(
    spark, age, status
):
    df = make_raw_prices_df(spark, [price_row("AAA", "2026-01-05", 1)])
    tables = {DAILY.table: df, WEEKLY.table: df.where(lit(False))}
    assert to_sorted_tuples(table_freshness(tables, DEFAULT_EXTRACTED_AT + age)) == [
        (DAILY.table, DEFAULT_EXTRACTED_AT, age / timedelta(hours=1), status),
        (WEEKLY.table, None, None, "error"),
    ]
