"""Model fitting and forecasting queries. Holdout evaluation metrics are logged."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemart.learning import anomalies, clusters, factor, forecasts, garch, sectors
from quotemart.operators.market import build_return_series, compute_risk_profiles
from quotemart.operators.metrics import rolling_windows
from quotemart.queries.common import read_staged_bars, read_staged_companies
from quotemart.sources.feeds import OVERVIEW
from quotemart.sources.inputs import read_raw

log = logging.getLogger(__name__)

# Train/test split: train on outcomes before this date and predict sessions on or after it.
SPLIT_DATE = date(2026, 3, 1)


def volatility_forecast(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Forecast each ticker's volatility 30 sessions ahead, with current and realized values."""
    predictions = forecasts.forecast_volatility(
        rolling_windows(read_staged_bars(spark, folder)), split
    )
    log.info(
        "volatility forecast: %s", forecasts.compute_volatility_mae(predictions).first()
    )
    return predictions


def trend_flip_forecast(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Predict the probability of a trend reversal five sessions ahead, with the actual outcome."""
    predictions = forecasts.forecast_trend_flips(
        rolling_windows(read_staged_bars(spark, folder)), split
    )
    log.info("trend flip forecast: %s", forecasts.compute_flip_auc(predictions).first())
    return predictions


def garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each ticker's returns and forecast next-session volatility."""
    return garch.fit_garch(build_return_series(read_staged_bars(spark, folder)))


def leading_return_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first principal component of returns and each ticker's loading on it."""
    return factor.compute_pca_loadings(
        build_return_series(read_staged_bars(spark, folder))
    )


def ticker_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group tickers into five clusters by return, volatility and beta."""
    return clusters.cluster_by_risk(
        compute_risk_profiles(read_staged_bars(spark, folder))
    )


def sector_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each company's sector from its description, as a fallback for invalid sectors."""
    descriptions = sectors.get_latest_descriptions(read_raw(spark, folder, OVERVIEW))
    suggestions = sectors.predict_sectors(
        read_staged_companies(spark, folder), descriptions
    )
    log.info(
        "sector suggestions: %s", sectors.compute_holdout_accuracy(suggestions).first()
    )
    return suggestions


def bad_tick_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all bars by anomaly score to identify likely data errors."""
    return anomalies.score_bars(read_staged_bars(spark, folder))
