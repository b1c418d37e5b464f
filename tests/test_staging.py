import re
from datetime import timedelta
from decimal import Decimal

import pytest

from quotemart.functions.parsing import DATE_PARSER
from quotemart.operators.repeats import deduplicate_with_latest_timestamp
from quotemart.operators.staging import (
    PRICE_LOG_SPEC,
    UnparseableValueError,
    get_latest_staged_session,
    stage_companies,
    stage_prices,
    stage_weekly_prices,
)
from tests.builders import (
    utc_datetime,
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

EARLY = utc_datetime("2026-01-06")
LATE = utc_datetime("2026-01-07")

# Synthetic raw values, many deliberately malformed. None marks the unparseable ones.
PARSING_CASES = {
    "close": {
        "23.4500": Decimal("23.45"),
        "  -1.5 ": Decimal("-1.5"),
        "+.5": Decimal("0.5"),
        "5.": Decimal(5),
        "1.5E+2": Decimal(150),
        "0e50": Decimal(0),
        "1e-999999999999": Decimal(0),
        "5e-10": Decimal("1e-9"),
        "1.0000000005": Decimal("1.000000001"),
        "-1.0000000005": Decimal("-1.000000001"),
        "9999999999999999999.9999999994": Decimal("9999999999999999999.999999999"),
        "9999999999999999999.9999999995": None,
        **dict.fromkeys(
            ["", ".", "-", "None", "NaN", "Infinity", "12,5", "1e400", "1 2", "1d"]
        ),
        **dict.fromkeys(["\t1", "1\n", "١٢", "0x10", "1e"]),
    },
    "volume": {
        " +12 ": 12,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "1.0", "1e3", "1,000", "", "7\n"]),
    },
    "trade_date": {
        "2024-02-29": day("2024-02-29"),
        "2026-12-31": day("2026-12-31"),
        **dict.fromkeys(
            ["2026-02-29", "2026-13-01", "2026-1-5", "2026-01", "0000-01-01", ""]
        ),
        **dict.fromkeys(
            ["2026-01-05 16:00:00", " 2026-01-05", "2026-01-05\n", "2026/01/05"]
        ),
    },
}


@pytest.mark.parametrize("column", PARSING_CASES)
def test_each_row_is_either_parsed_or_quarantined(spark, column):
    cases = PARSING_CASES[column]
    raw_df = make_raw_prices_df(
        spark, [price_row(text, "2026-01-05", 1) | {column: text} for text in cases]
    )
    parsed = to_sorted_tuples(
        stage_prices(raw_df), "ticker", PRICE_LOG_SPEC.names[column]
    )
    assert dict(parsed) == {
        text: value for text, value in cases.items() if value is not None
    }
    assert to_sorted_tuples(
        PRICE_LOG_SPEC.unreadable_values(raw_df), "column_name", "raw_value"
    ) == sorted((column, text) for text, value in cases.items() if value is None)


def test_deduplication_keeps_entire_latest_parseable_row(spark):
    rows = [
        price_row("NEW", "2026-01-05", 20, EARLY),
        price_row("NEW", "2026-01-05", 10, LATE, volume=None),
        price_row("OLD", "2026-01-05", 20, EARLY),
        price_row("OLD", "2026-01-05", 10, LATE, volume="None"),
    ]
    assert to_sorted_tuples(
        make_bars_df(spark, rows), "ticker", "close_price", "volume", "_extracted_at"
    ) == [
        ("NEW", 10, None, LATE),
        ("OLD", 20, 100, EARLY),
    ]


def test_ties_are_broken_by_highest_value_with_nulls_last(spark):
    rows = [price_row("AAA", "2026-01-05", close) for close in ("9", "10.0", None)]
    assert to_sorted_tuples(make_bars_df(spark, rows), "close_price") == [(10,)]


def test_staging_is_independent_of_order_partitioning_and_duplicates(spark):
    rows = price_history("AAA", range(1, 9), EARLY) + price_history(
        "AAA", range(2, 6), LATE
    )
    shuffled_df = make_raw_prices_df(spark, rows[::-1] * 3).repartition(5)
    assert to_sorted_tuples(stage_prices(shuffled_df)) == to_sorted_tuples(
        make_bars_df(spark, rows)
    )


def test_strict_mode_fails_even_on_superseded_value(spark):
    valid_row = price_row("AAA", "2026-01-05", 10, LATE)
    assert (
        stage_prices(make_raw_prices_df(spark, [valid_row]), strict=True).count() == 1
    )
    invalid_df = make_raw_prices_df(
        spark, [valid_row, price_row("AAA", "2026-01-05", 10, EARLY, low="-")]
    )
    for stage in (stage_prices, stage_weekly_prices):
        with pytest.raises(UnparseableValueError, match="'-' as low of 'AAA'"):
            stage(invalid_df, strict=True)
    profile = profile_row("AAA", MarketCapitalization="None")
    with pytest.raises(UnparseableValueError):
        stage_companies(make_raw_profiles_df(spark, [profile]), strict=True)


def test_profile_staging_preserves_strings_and_nulls(spark):
    rows = [
        profile_row("AAA", EARLY),
        profile_row("AAA", LATE, Sector=" None", MarketCapitalization=None),
        profile_row("BBB", LATE, MarketCapitalization="-"),
    ]
    assert to_sorted_tuples(
        make_companies_df(spark, rows), "ticker", "sector", "market_cap"
    ) == [("AAA", " None", None)]


def test_complete_week_replaces_partial_week(spark):
    rows = [
        price_row("AAA", "2026-01-07", 10, EARLY),
        price_row("AAA", "2026-01-11", 11, LATE),
    ]
    weekly_df = stage_weekly_prices(make_raw_prices_df(spark, rows))
    assert to_sorted_tuples(weekly_df, "week_start", "close_price") == [
        (day("2026-01-05"), 11)
    ]


def test_duplicates_are_removed_per_chunk(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        price_row("AAA", "2026-01-05", None, extracted_at)
        for extracted_at in (LATE, EARLY, EARLY)
    ]
    raw_df = make_raw_prices_df(session, rows).coalesce(1)
    assert to_sorted_tuples(
        deduplicate_with_latest_timestamp(raw_df), "close", "_extracted_at"
    ) == [(None, LATE)]
    assert to_sorted_tuples(
        deduplicate_with_latest_timestamp(raw_df, chunk_bytes=1), "_extracted_at"
    ) == [(EARLY,), (LATE,)]


def test_latest_session_ignores_unparseable_rows_and_null_symbols(spark):
    # Deliberately invalid synthetic rows, all dated after the valid ones.
    invalid_rows = [
        price_row("AAA", "2026-02-30", 1),
        price_row("AAA", "2026-01-09", "-"),
    ]
    invalid_rows.append(price_row(None, "2026-01-08", 1))
    valid_rows = price_history("AAA", [1, 2])
    latest_date = day("2026-01-06")
    for rows, expected in (
        (valid_rows, latest_date),
        (valid_rows + invalid_rows, latest_date),
        (invalid_rows, None),
        ([], None),
    ):
        assert get_latest_staged_session(make_raw_prices_df(spark, rows)) == expected


def test_date_fast_path_matches_exactly_the_days_of_a_non_leap_year():
    candidates = (
        f"2026-{month:02}-{day_of_month:02}"
        for month in range(20)
        for day_of_month in range(40)
    )
    matches = [text for text in candidates if re.fullmatch(DATE_PARSER.everyday, text)]
    assert matches == [str(day("2026-01-01") + timedelta(n)) for n in range(365)]
