"""Test queries on small market datasets against hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pytest import approx

from quotemart.operators.rollups import monthly_bars
from quotemart.queries.catalog import all_queries
from quotemart.queries.common import EARLIER_RUN_AT, RUN_AT
from quotemart.schemas import MA_30, MA_50, TREND_FLAG
from quotemart.sources.feeds import DAILY
from tests.builders import (
    DEFAULT_EXTRACTED_AT,
    utc_datetime,
    make_bars_df,
    day,
    price_history,
    price_row,
    profile_row,
    response_row,
    to_sorted_tuples,
    weekdays,
    write_inputs,
)

DATES = weekdays(80)
DAY = timedelta(days=1)
# The moving averages are equal at session 50. The closes of 20 push the short average above
# the long one, and the closes of 1 eventually bring it below.
RISE_AND_FALL_CLOSES = [10] * 50 + [20, 20, 1, 1, 1, 1, 1]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables) -> list[tuple]:
        input_dir = write_inputs(tmp_path, **tables) if tables else str(tmp_path)
        return to_sorted_tuples(all_queries()[query_name](spark, input_dir), *columns)

    return run_query


def make_price_histories(**closes_by_symbol) -> list[dict]:
    return [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in price_history(symbol, closes)
    ]


def test_dashboard_queries_return_scorecard_trend_series_and_market_caps(ask):
    daily = make_price_histories(RAMP=range(1, 61), STALE=[5] * 59, FUND=[7] * 60)
    profiles = [
        profile_row("RAMP", Sector="HEALTHCARE"),
        profile_row("STALE", Currency="EUR"),
    ]
    columns = ("ticker", "close_price", "daily_return", "trend_label")
    scorecard = ask("latest_scorecard", *columns, daily=daily, profiles=profiles)
    assert scorecard == [("RAMP", 60, approx(1 / 59), "Uptrend")]
    series = ask("trend_series", "days_from_latest", "close_price", MA_30, MA_50)
    assert (len(series), series[0], series[-1]) == (
        23,
        (0, 60, 45.5, 35.5),
        (30, 38, 23.5, None),
    )
    assert ask("market_cap_per_ticker") == [
        ("RAMP", "HEALTHCARE", "USD", 5_000_000),
        ("STALE", "ENERGY", "EUR", 5_000_000),
    ]


def test_top_movers_ranks_by_return_then_ticker_and_excludes_splits(ask):
    closes = {"B": [10, 12], "A": [5, 6], "C": [10, 11], "D": [10, 9]}
    closes |= {"FLAT": [3, 3], "SPLIT": [8, 4]}
    tables = {
        "daily": make_price_histories(**closes),
        "profiles": map(profile_row, closes),
    }
    assert ask("top_movers", "side", "position", "ticker", **tables) == [
        *(("gainer", rank, ticker) for rank, ticker in enumerate("ABC", 1)),
        ("loser", 1, "D"),
    ]


def test_market_beta_is_two_when_the_only_other_ticker_is_flat(ask):
    daily = make_price_histories(FLAT=[5] * 62, MOVES=[10, 11] * 31)
    result = ask(
        "market_beta", "ticker", "observations", "beta", "r_squared", daily=daily
    )
    assert result == [("FLAT", 61, 0, None), ("MOVES", 61, approx(2), approx(1))]


def test_detects_moving_average_crossovers_and_trend_periods(ask):
    columns = ("trade_date", "direction", "return_5_sessions")
    crossovers = ask(
        "trend_crossovers",
        *columns,
        daily=make_price_histories(AAA=RISE_AND_FALL_CLOSES),
    )
    assert crossovers == [
        (DATES[50], "golden", approx(-0.95)),
        (DATES[54], "death", None),
    ]
    assert ask(
        "trend_spells", "start_date", "trend_label", "sessions", "end_close", "is_open"
    ) == [
        (DATES[49], "Downtrend", 1, 10, False),
        (DATES[50], "Uptrend", 4, 1, False),
        (DATES[54], "Downtrend", 3, 1, True),
    ]


def test_backtests_lag_signals_by_one_session(ask):
    tables = {
        "daily": make_price_histories(AAA=[10] * 50 + [12, 15, 9]),
        "profiles": [profile_row("AAA")],
    }
    assert ask("trend_following_backtest", **tables) == [
        ("AAA", 3, 2, approx(-0.25), approx(-0.1))
    ]
    assert ask("value_at_risk_backtest", "month_start", "observations", "breaches") == [
        (day("2026-02-01"), 9, 0),
        (day("2026-03-01"), 13, 1),
    ]


def test_weekly_moving_averages_and_reconciliation_with_daily_bars(ask):
    fridays = [day("2026-01-09") + 7 * DAY * n for n in range(40)]
    weekly = [price_row("AAA", friday, n) for n, friday in enumerate(fridays, 1)]
    weekly[0] |= {"open": "4", "high": "4", "volume": "200"}
    daily = make_price_histories(AAA=[4, 1]) + [price_row("AAA", fridays[1], 9)]
    columns = ("week_index", "weekly_return", "close_ma_10_week", "close_ma_40_week")
    trend = ask("weekly_trend", *columns, weekly=weekly, daily=daily)
    assert (trend[8], trend[39]) == (
        (9, 1 / 8, None, None),
        (40, approx(1 / 39), 35.5, 20.5),
    )
    weeks = ask("weekly_daily_reconciliation", "trade_date", "daily_sessions", "status")
    assert [week[1:] for week in weeks[:3]] == [
        (2, "agree"),
        (1, "differ"),
        (0, "no_daily"),
    ]


def test_lookback_delta_classifies_applied_and_missed_upserts(ask):
    existing_rows = price_history("AAA", [1] * 5, EARLIER_RUN_AT - DAY)
    incoming_rows = price_history("AAA", [2, 2, 1, 1, 1, 1], RUN_AT) + price_history(
        "NEW", [3], RUN_AT
    )
    result = ask(
        "lookback_delta",
        "ticker",
        "trade_date",
        "action",
        daily=existing_rows + incoming_rows,
    )
    expected_actions = [
        "missed_update",
        "update",
        *["unchanged"] * 3,
        "insert",
        "missed_insert",
    ]
    assert [action for *_, action in result] == expected_actions


def test_freshness_is_evaluated_per_symbol(ask):
    age_hours = {"A": 36, "B": 37, "C": 73}
    daily = [
        price_row(s, DATES[0], 1, RUN_AT - timedelta(hours=age))
        for s, age in age_hours.items()
    ]
    tables = {"daily": daily, "responses": [response_row(DAILY, None, "D")]}
    result = ask("symbol_freshness", "table_name", "symbol", "status", **tables)
    statuses = [status for table, _, status in result if table == DAILY.table]
    assert statuses == ["pass", "warn", "error", "missing"]


def test_restatement_revises_point_in_time_signal(ask):
    extracted_at = utc_datetime(f"{DATES[49]} 22:00")
    restated_at = utc_datetime(f"{DATES[49]} 22:00") + 3 * DAY
    daily = price_history("AAA", [10] * 49 + [40], extracted_at)
    daily += [
        price_row("AAA", DATES[49], 7, restated_at),
        price_row("AAA", DATES[48], 9, restated_at),
    ]
    columns = (MA_50, "session_index", TREND_FLAG, "final_flag", "revised")
    assert ask("signals_as_known", *columns, daily=daily) == [
        (Decimal("9.92"), 50, False, False, False),
        (Decimal("10.6"), 50, True, False, True),
    ]
    assert ask("restatement_ages") == [(3, 1, 0.5), (4, 1, 1.0)]


def test_bars_join_profile_as_of_end_of_trade_date(ask):
    profiles = [
        profile_row("AAA", utc_datetime("2026-01-06 23:59")),
        profile_row("AAA", utc_datetime("2026-01-07")),
    ]
    profiles.append(profile_row("AAA", utc_datetime("2026-01-08"), Sector="UTILITIES"))
    tables = {"daily": make_price_histories(AAA=[1, 2, 3, 4]), "profiles": profiles}
    result = ask(
        "bars_with_profile_as_of", "close_price", "profile_version", "sector", **tables
    )
    assert result == [
        (1, None, None),
        (2, 1, "ENERGY"),
        (3, 1, "ENERGY"),
        (4, 2, "UTILITIES"),
    ]


def test_finds_duplicate_extracts_and_symbol_aliases(ask):
    daily = (
        make_price_histories(AAA=[1, 2, 3]) * 2
        + make_price_histories(aaa=[1, 9])
        + make_price_histories(aaa=[1])
    )
    assert ask("repeated_extracts", daily=daily) == [
        ("AAA", DEFAULT_EXTRACTED_AT, 3, 2)
    ]
    assert ask("symbol_aliases") == [("aaa", "AAA", 2, 1, 1)]


def test_trailing_returns_fall_back_to_weekly_feed_for_long_horizons(ask):
    daily_closes = (
        ("2026-02-27", 80),
        ("2026-03-02", 90),
        ("2026-03-31", 100),
        ("2026-04-01", 0),
    )
    weekly_closes = (("2025-03-28", 50), ("2026-02-27", 1))
    daily, weekly = (
        [price_row("AAA", *bar) for bar in bars]
        for bars in (daily_closes, weekly_closes)
    )
    columns = ("months", "start_feed", "trailing_return")
    assert ask("trailing_returns", *columns, daily=daily, weekly=weekly) == [
        (1, "daily", 0.25),
        *((months, "weekly", 1.0) for months in (3, 6, 12)),
        *((months, None, None) for months in (36, 60, 120)),
    ]


def test_sector_index_forward_fills_prices_and_rebalances_on_point_in_time_market_caps(
    ask,
):
    bars = [
        ("A", "01-30", 10),
        ("A", "02-02", 12),
        ("A", "03-02", 15),
        ("B", "01-30", 10),
    ]
    bars += [("B", "02-03", 6), ("NEW", "03-02", 1)]
    market_caps = [
        ("A", "01-15", "3"),
        ("B", "01-15", "1"),
        ("B", "02-01", "9"),
        ("NEW", "01-15", "5"),
    ]
    daily = [price_row(symbol, f"2026-{date}", close) for symbol, date, close in bars]
    profiles = [
        profile_row(s, utc_datetime(f"2026-{d}"), MarketCapitalization=cap)
        for s, d, cap in market_caps
    ]
    result = ask("sector_index", daily=daily, profiles=profiles)
    assert [row[3:] for row in result] == [
        (2, approx(x)) for x in (115, 105, 105 * 1.0625)
    ]


def test_peer_valuation_computes_industry_median_and_percentile(ask):
    pe_ratios = {
        "A": "-5",
        "B": "10",
        "C": "1e1",
        "D": "10.1",
        "E": "11",
        "F": "90",
        "G": "None",
    }
    profiles = [
        profile_row(symbol, PERatio=ratio) for symbol, ratio in pe_ratios.items()
    ]
    profiles.append(profile_row("G", DEFAULT_EXTRACTED_AT - DAY, PERatio="1"))
    profiles.append(profile_row("H", PERatio="1", Industry=None))
    result = ask(
        "peer_valuation",
        "ticker",
        "peers",
        "peer_median",
        "percentile",
        profiles=profiles,
    )
    assert result == [
        *((t, 6, 10.05, approx(n / 12)) for t, n in zip("ABCDEF", (1, 4, 4, 7, 9, 11))),
        ("H", None, None, None),
    ]


def test_monthly_bars_distinguish_volume_overflow_from_null_volume(spark):
    volumes = {"HUGE": str(2**62), "NONE": None}
    rows = [
        price_row(s, date, 1, volume=volumes[s]) for s in volumes for date in DATES[:2]
    ]
    result = to_sorted_tuples(
        monthly_bars(make_bars_df(spark, rows)), "ticker", "volume", "volume_overflows"
    )
    assert result == [("HUGE", None, True), ("NONE", None, False)]
