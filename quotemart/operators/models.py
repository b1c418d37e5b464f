"""Builders for the eight models, keyed by the names used in data quality checks and SQL queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from quotemart.functions.clock import to_utc
from quotemart.operators import marts
from quotemart.operators.metrics import RETURN_COLUMNS, ROLLING_COLUMNS
from quotemart.operators.staging import STAGED_PRICE_COLUMNS

STAGED_PRICES = "staged_prices"
STAGED_COMPANIES = "staged_companies"
RETURNS = "daily_returns"
ROLLING = "rolling_windows"
DIMENSION = "dim_companies"
PRICE_FACT = "fct_daily_prices"
PERFORMANCE = "ticker_performance"
REPORT = "ticker_report"

MARTS = (DIMENSION, PRICE_FACT, PERFORMANCE, REPORT)


def build_views(metrics_df: DataFrame, companies_df: DataFrame) -> dict[str, DataFrame]:
    """Build the staging and intermediate models from ``with_metrics`` output and the profiles."""
    return {
        STAGED_PRICES: metrics_df.select(*STAGED_PRICE_COLUMNS),
        STAGED_COMPANIES: companies_df,
        RETURNS: metrics_df.select(*RETURN_COLUMNS),
        ROLLING: metrics_df.select(*ROLLING_COLUMNS),
    }


def build_models(
    metrics_df: DataFrame, companies_df: DataFrame, run_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Build the four views and four marts, keyed by model name.

    All six price models derive from ``metrics_df``, so materializing that one DataFrame ensures
    the raw log is staged only once.
    """
    run_at = to_utc(run_at)
    views = build_views(metrics_df, companies_df)
    performance_df = marts.build_performance_fact(metrics_df, run_at)
    return views | {
        DIMENSION: marts.build_company_dimension(companies_df, run_at),
        PRICE_FACT: marts.build_price_fact(views[STAGED_PRICES], run_at),
        PERFORMANCE: performance_df,
        REPORT: marts.ticker_report(performance_df, companies_df),
    }
