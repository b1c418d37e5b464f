"""The suite of 113 data quality checks on the raw tables and the eight models."""

from __future__ import annotations

from collections.abc import Container, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotemart.functions.prices import OUTLIER_RETURN_THRESHOLD
from quotemart.operators.frames import union_with_tag
from quotemart.operators.marts import PRICE_KEY
from quotemart.operators.models import (
    DIMENSION,
    PERFORMANCE,
    PRICE_FACT,
    REPORT,
    RETURNS,
    ROLLING,
    STAGED_COMPANIES,
    STAGED_PRICES,
)
from quotemart.operators.staging import STAGED_COMPANY_COLUMNS, STAGED_PRICE_COLUMNS
from quotemart.quality.checks import (
    WARN,
    Check,
    CrossCheck,
    ForeignKeyCheck,
    RowRule,
    UniqueKeyCheck,
    accepted_values,
    not_null,
    make_precheck,
    unique,
)
from quotemart.schemas import (
    BAR_KEY,
    BAR_VALUES,
    DOWNTREND,
    EXTRACTED_AT,
    LOADED_AT,
    MA_30,
    MA_50,
    NO_TREND,
    SECTORS,
    TREND_FLAG,
    UPTREND,
    VOLATILITY,
)
from quotemart.sources.feeds import DAILY, OVERVIEW, WEEKLY

# Allows for a weekend with a holiday on both sides. A longer gap may indicate missing data.
MAX_SESSION_GAP_DAYS = 5
IMPLAUSIBLE_VOLATILITY = 2.0


def find_close_mismatches(price_fact: DataFrame, performance: DataFrame) -> DataFrame:
    """Find sessions present in both independently built fact tables whose closes differ."""
    price_fact_closes = price_fact.select(
        *BAR_KEY, col("close_price").alias("close_from_daily_prices")
    )
    performance_closes = performance.select(
        *BAR_KEY, col("close_price").alias("close_from_performance")
    )
    return price_fact_closes.join(performance_closes, list(BAR_KEY)).where(
        col("close_from_daily_prices") != col("close_from_performance")
    )


def find_future_sessions(
    price_fact: DataFrame, performance: DataFrame, today: date
) -> DataFrame:
    """Find future-dated sessions in either fact table, which suggest an upstream time zone error."""
    facts = {
        "fct_daily_prices": price_fact,
        "fct_ticker_performance_daily": performance,
    }
    sessions = union_with_tag(
        {name: fact.select(*BAR_KEY) for name, fact in facts.items()}, "source_model"
    )
    return sessions.where(col("trade_date") > today).select(*BAR_KEY, "source_model")


def _not_future_condition(today: date) -> str:
    return f"trade_date <= DATE '{today.isoformat()}'"


def _average_within_close_range(rolling: DataFrame) -> Column:
    closes = rolling.select("close_price")
    min_close = closes.agg(F.min("close_price"))
    max_close = closes.agg(F.max("close_price"))
    return col(MA_30).between(min_close.scalar(), max_close.scalar())


def _rule_if_not_null(
    relation: str, name: str, column: str, comparison: str, **options: str
) -> RowRule:
    return RowRule(
        relation, name, f"{column} {comparison}", f"{column} IS NOT NULL", **options
    )


_REQUIRED_COMPANY_COLUMNS = [
    name for name in STAGED_COMPANY_COLUMNS if name != "industry"
]

NOT_NULL_CHECKS = (
    *not_null(DAILY.table, "symbol", "trade_date", EXTRACTED_AT),
    *not_null(WEEKLY.table, "symbol", "trade_date", EXTRACTED_AT),
    *not_null(OVERVIEW.table, "symbol", EXTRACTED_AT),
    *not_null(STAGED_PRICES, *STAGED_PRICE_COLUMNS),
    *not_null(STAGED_COMPANIES, *_REQUIRED_COMPANY_COLUMNS),
    *not_null(RETURNS, *STAGED_PRICE_COLUMNS),
    *not_null(ROLLING, *STAGED_PRICE_COLUMNS, "session_index"),
    *not_null(DIMENSION, *_REQUIRED_COMPANY_COLUMNS, LOADED_AT),
    *not_null(PRICE_FACT, PRICE_KEY, *BAR_KEY, *BAR_VALUES),
    *not_null(PERFORMANCE, *STAGED_PRICE_COLUMNS, LOADED_AT),
    *not_null(REPORT, "ticker", "company_name", "sector", "trade_date", "close_price"),
    *not_null(REPORT, "trend_label", "is_latest_session", "days_from_latest"),
)

KEY_CHECKS = (
    unique(STAGED_COMPANIES, "ticker"),
    unique(DIMENSION, "ticker"),
    unique(PRICE_FACT, PRICE_KEY, wide=True),
    *(
        unique(relation, *BAR_KEY)
        for relation in (
            STAGED_PRICES,
            RETURNS,
            ROLLING,
            PRICE_FACT,
            PERFORMANCE,
            REPORT,
        )
    ),
)

# Not part of the suite: the raw logs have duplicate keys by design, and these measure how many.
RAW_KEY_CHECKS = (
    unique(DAILY.table, "symbol", "trade_date"),
    unique(WEEKLY.table, "symbol", "trade_date"),
    unique(OVERVIEW.table, "symbol"),
)

VALUE_CHECKS = (
    accepted_values(STAGED_COMPANIES, "sector", SECTORS, severity=WARN),
    accepted_values(DIMENSION, "sector", SECTORS, severity=WARN),
    accepted_values(REPORT, "trend_label", (UPTREND, DOWNTREND, NO_TREND)),
)

ORPHAN_CHECKS = tuple(
    ForeignKeyCheck(fact, "has_company", "ticker", DIMENSION)
    for fact in (PRICE_FACT, PERFORMANCE)
)

AVERAGE_IN_BOUNDS = RowRule(
    ROLLING, "ma_30_in_bounds", _average_within_close_range, f"{MA_30} IS NOT NULL"
)

METRIC_RULES = (
    _rule_if_not_null(
        RETURNS,
        "return_plausible",
        "abs(daily_return)",
        f"< {OUTLIER_RETURN_THRESHOLD}",
        severity=WARN,
    ),
    _rule_if_not_null(
        RETURNS, "dates_advance", "prev_trade_date", "< trade_date", severity=WARN
    ),
    AVERAGE_IN_BOUNDS,
    _rule_if_not_null(ROLLING, "volatility_not_negative", VOLATILITY, ">= 0"),
    _rule_if_not_null(
        ROLLING,
        "volatility_plausible",
        VOLATILITY,
        f"< {IMPLAUSIBLE_VOLATILITY}",
        severity=WARN,
    ),
    RowRule(ROLLING, "ma_30_warmup", f"{MA_30} IS NULL", "session_index < 30"),
    RowRule(ROLLING, "ma_50_warmup", f"{MA_50} IS NULL", "session_index < 50"),
    _rule_if_not_null(PERFORMANCE, "volatility_not_negative", VOLATILITY, ">= 0"),
    _rule_if_not_null(
        PERFORMANCE, "flag_matches", TREND_FLAG, f"= ({MA_30} > {MA_50})"
    ),
    RowRule(PERFORMANCE, "flag_warmup", f"{TREND_FLAG} IS NULL", f"{MA_50} IS NULL"),
    RowRule(REPORT, "latest_is_zero", "days_from_latest = 0", "is_latest_session"),
    RowRule(
        REPORT, "label_matches", f"trend_label = '{NO_TREND}'", f"{TREND_FLAG} IS NULL"
    ),
)

# Only a warning, since a gap could be either a market closure or a missed extract.
SESSION_GAPS = RowRule(
    ROLLING,
    "check_session_gaps",
    f"days_since_prev_session <= {MAX_SESSION_GAP_DAYS}",
    severity=WARN,
)
VOLATILITY_WARMUP = RowRule(
    ROLLING,
    "check_volatility_warmup",
    f"{VOLATILITY} IS NOT NULL",
    "session_index >= 31",
)


def price_rules(today: date) -> list[RowRule]:
    """Build the range checks on prices, volume, dates and market cap."""
    in_range = "BETWEEN low_price AND high_price"
    rules = (
        ("high_not_below_low", "high_price >= low_price", (STAGED_PRICES, PRICE_FACT)),
        (
            "close_in_range",
            f"close_price {in_range}",
            (STAGED_PRICES, PRICE_FACT, PERFORMANCE),
        ),
        ("open_in_range", f"open_price {in_range}", (PRICE_FACT,)),
        ("date_not_future", _not_future_condition(today), (PRICE_FACT,)),
        ("volume_not_negative", "volume >= 0", (STAGED_PRICES,)),
        ("market_cap_positive", "market_cap > 0", (STAGED_COMPANIES, DIMENSION)),
    )
    return [
        RowRule(relation, name, predicate)
        for name, predicate, relations in rules
        for relation in relations
    ]


def build_full_suite(today: date) -> list[Check]:
    """Return every check that a build runs before publishing."""
    return [
        *NOT_NULL_CHECKS,
        *KEY_CHECKS,
        *VALUE_CHECKS,
        *ORPHAN_CHECKS,
        *price_rules(today),
        *METRIC_RULES,
        SESSION_GAPS,
        VOLATILITY_WARMUP,
        CrossCheck(
            PERFORMANCE,
            "check_marts_agree",
            lambda models: find_close_mismatches(
                models[PRICE_FACT], models[PERFORMANCE]
            ),
        ),
        CrossCheck(
            PERFORMANCE,
            "check_future_dates",
            lambda models: find_future_sessions(
                models[PRICE_FACT], models[PERFORMANCE], today
            ),
            parts=tuple(
                RowRule(fact, "check_future_dates", _not_future_condition(today))
                for fact in (PRICE_FACT, PERFORMANCE)
            ),
        ),
    ]


def with_prechecks(
    checks: Iterable[Check], scattered: Container[str] = ()
) -> list[Check]:
    """Return the checks for ``audit``, with prechecks replacing those that would rescan the bars.

    Relations in ``scattered`` get no prechecks. Each ticker's month is spread over many of their
    files, so the monthly aggregates would be larger than the input rows.
    """
    day_counts = ", ".join(
        f"count_if(day(trade_date) <=> {day})" for day in (*range(1, 32), "NULL")
    )
    range_aggs = (
        f"min({MA_30}) AS least_average",
        f"max({MA_30}) AS most_average",
        "min(close_price) AS least_close",
        "max(close_price) AS most_close",
    )
    out_of_bounds = (
        "min(least_average) < min(least_close) OR max(most_average) > max(most_close)"
    )

    def apply_precheck(check: Check) -> Check:
        if isinstance(check, UniqueKeyCheck) and check.columns == BAR_KEY:
            return make_precheck(
                check,
                [f"greatest({day_counts}) AS most_per_day"],
                "max(most_per_day) > 1",
            )
        return (
            make_precheck(check, range_aggs, out_of_bounds)
            if check == AVERAGE_IN_BOUNDS
            else check
        )

    return [
        check if check.relation in scattered else apply_precheck(check)
        for check in checks
    ]
