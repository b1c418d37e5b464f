"""Queries for the eight models, from the staging views to the denormalized report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quotemart.operators import marts, metrics, models
from quotemart.operators.staging import (
    filter_extracted_before,
    get_latest_staged_session,
    stage_companies,
    stage_prices,
)
from quotemart.plans.facts import merge_price_log
from quotemart.plans.stage import quarantine
from quotemart.queries.common import (
    FACT_GRAIN,
    RUN_AT,
    read_staged_bars,
    read_staged_companies,
    scratch_fact,
    create_scratch_schema,
    scratch_table,
)
from quotemart.sources.feeds import DAILY, OVERVIEW
from quotemart.sources.inputs import read_raw

FIRST_DIMENSION_BUILD_AT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _register_view(rows: DataFrame, name: str) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows


def staged_prices(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Register a view of the latest valid bar per ticker and session; quarantine invalid rows."""
    raw = read_raw(spark, folder, DAILY)
    quarantine(raw, DAILY, create_scratch_schema(spark))
    return _register_view(stage_prices(raw, strict), models.STAGED_PRICES)


def staged_companies(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Register a view of the latest valid profile per ticker; quarantine invalid rows."""
    raw = read_raw(spark, folder, OVERVIEW)
    quarantine(raw, OVERVIEW, create_scratch_schema(spark))
    return _register_view(stage_companies(raw, strict), models.STAGED_COMPANIES)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar with its previous session, the gap in days and the simple return."""
    return metrics.daily_returns(read_staged_bars(spark, folder))


def rolling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar with its moving averages, annualized volatility and trend flag."""
    return metrics.rolling_windows(read_staged_bars(spark, folder))


def dim_companies(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Build the company dimension as of the start of the year, then overwrite it with a rebuild."""
    raw = read_raw(spark, folder, OVERVIEW)
    dimension = scratch_table(spark, models.DIMENSION)
    initial_raw = filter_extracted_before(raw, FIRST_DIMENSION_BUILD_AT)
    for profiles, built_at in ((initial_raw, FIRST_DIMENSION_BUILD_AT), (raw, run_at)):
        dimension.replace(
            marts.build_company_dimension(stage_companies(profiles), built_at)
        )
    return dimension.read()


def fct_daily_prices(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT, grain: str = FACT_GRAIN
) -> DataFrame:
    """Build the price fact with a full refresh, partitioned by date and clustered by ticker."""
    fact = scratch_fact(spark, models.PRICE_FACT, grain)
    return merge_price_log(
        fact, read_raw(spark, folder, DAILY), run_at, full_refresh=True
    ).read()


def ticker_performance(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Rebuild the performance mart from the full daily log so that it reflects all corrections."""
    performance = marts.build_performance_fact(
        metrics.with_metrics(read_staged_bars(spark, folder)), run_at
    )
    return scratch_table(spark, models.PERFORMANCE).replace(performance).read()


def ticker_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard table of performance, company attributes, trend label and recency."""
    performance = metrics.with_metrics(read_staged_bars(spark, folder))
    latest_session = get_latest_staged_session(read_raw(spark, folder, DAILY))
    report = marts.ticker_report(
        performance, read_staged_companies(spark, folder), latest_session
    )
    return scratch_table(spark, models.REPORT).replace(report).read()
