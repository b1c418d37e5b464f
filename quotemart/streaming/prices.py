"""Streaming jobs over raw daily price rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotemart.functions.clock import utc_date
from quotemart.functions.prices import bar_error_conditions, trend_label
from quotemart.functions.rows import any_of, true_condition_names
from quotemart.functions.windows import ticker_window
from quotemart.operators.marts import with_price_key
from quotemart.operators.metrics import get_latest_bars, with_metrics
from quotemart.operators.staging import PRICE_LOG_SPEC, deduplicate_bars, stage_prices
from quotemart.schemas import BAR_KEY, EXTRACTED_AT, METRICS, TREND_FLAG
from quotemart.session import run_concurrently
from quotemart.sources.logs import ParquetLog
from quotemart.sources.tables import Schema
from quotemart.streaming.live_tables import LiveTable
from quotemart.streaming.sinks import start_foreach_batch, start

LIVE_PRICES = "live_prices"
UNREADABLE_PRICES = "unreadable_prices"
SCORECARD = "live_scorecard"
RECENT_BARS = "recent_bars"
RESTATED_SESSIONS = "restated_sessions"
REPORTED_CLOSES = "reported_closes"
BAR_ALERTS = "bar_alerts"


def upsert_prices(
    raw_df: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the price fact table. Corrections of any age apply; stale late extracts are ignored."""

    def process_batch(batch_df: DataFrame, schema: Schema, batch_name: str) -> None:
        fact_table = LiveTable(schema, LIVE_PRICES, BAR_KEY)
        quarantine = ParquetLog(schema.spark, destination, UNREADABLE_PRICES)
        bars_df = with_price_key(stage_prices(batch_df))
        malformed_df = PRICE_LOG_SPEC.unreadable_rows(batch_df)
        run_concurrently(
            schema.spark,
            partial(
                fact_table.fold,
                bars_df,
                lambda df: with_price_key(deduplicate_bars(df)),
            ),
            partial(quarantine.append, malformed_df, batch_name),
        )

    return start_foreach_batch(
        raw_df.writeStream, process_batch, destination, LIVE_PRICES, interval
    )


def maintain_scorecard(
    raw_df: DataFrame,
    companies_df: DataFrame,
    destination: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each ticker's latest close, moving averages, volatility and trend.

    The state holds the latest 50 bars per ticker. Trading sessions are never deleted, so a bar
    that has left this window is never needed again.
    """

    def process_batch(batch_df: DataFrame, schema: Schema, _: str) -> None:
        recent_bars_df = LiveTable(schema, RECENT_BARS, ["ticker"]).fold(
            get_latest_bars(stage_prices(batch_df)),
            lambda df: get_latest_bars(deduplicate_bars(df)),
        )
        LiveTable(schema, SCORECARD, ["ticker"]).update(
            _build_scorecard(recent_bars_df, companies_df)
        )

    return start_foreach_batch(
        raw_df.writeStream, process_batch, destination, SCORECARD, interval
    )


def _build_scorecard(bars_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    return (
        with_metrics(bars_df)
        .withColumn("_is_last", lead("trade_date").over(ticker_window()).isNull())
        .where("_is_last")
        .join(companies_df.select("ticker", "company_name", "sector"), "ticker", "left")
        .select(
            "ticker",
            "company_name",
            "sector",
            "trade_date",
            "close_price",
            "daily_return",
            *METRICS,
            trend_label(col(TREND_FLAG)).alias("trend_label"),
        )
    )


def track_restatements(
    raw_df: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of trading sessions reported with more than one distinct close.

    The state has one row per distinct close, which avoids collecting a session's values in one row.
    """

    def process_batch(batch_df: DataFrame, schema: Schema, _: str) -> None:
        observations_df = PRICE_LOG_SPEC.sightings(batch_df).where(
            isnotnull("close_price")
        )
        closes_table = LiveTable(schema, REPORTED_CLOSES, BAR_KEY)
        updated_df = closes_table.fold(
            _distinct_closes(observations_df), _distinct_closes
        )
        LiveTable(schema, RESTATED_SESSIONS, BAR_KEY).update(
            _find_restated_sessions(updated_df)
        )

    return start_foreach_batch(
        raw_df.writeStream, process_batch, destination, RESTATED_SESSIONS, interval
    )


def _distinct_closes(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*BAR_KEY, "close_price").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max(EXTRACTED_AT).alias(EXTRACTED_AT),
    )


def _find_restated_sessions(closes_df: DataFrame) -> DataFrame:
    earliest_sort_key = struct(-unix_micros("first_seen_at"), "close_price")
    latest_sort_key = struct(EXTRACTED_AT, "close_price")
    return (
        closes_df.groupBy(*BAR_KEY)
        .agg(
            count("*").alias("distinct_closes"),
            F.max(earliest_sort_key)["close_price"].alias("first_close"),
            F.max(latest_sort_key)["close_price"].alias("latest_close"),
            F.min("close_price").alias("lowest_close"),
            F.max("close_price").alias("highest_close"),
            F.max(EXTRACTED_AT).alias("latest_extracted_at"),
        )
        .where(col("distinct_closes") > 1)
    )


def find_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw row and violated rule. Malformed rows only report 'unreadable'."""
    error_conditions = bar_error_conditions(today=utc_date(EXTRACTED_AT))
    is_readable = col("readable")
    violated_rules = when(
        is_readable, true_condition_names(error_conditions)
    ).otherwise(lit(["unreadable"]))
    return (
        PRICE_LOG_SPEC.parse(raw_df, col("trade_date").alias("date_text"))
        .where(~is_readable | any_of(error_conditions.values()))
        .select(
            col("ticker").alias("symbol"),
            col("date_text").alias("trade_date"),
            EXTRACTED_AT,
            explode(violated_rules).alias("rule"),
        )
    )


def emit_alerts(
    raw_df: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per invalid raw bar and violated rule to a Parquet folder as rows arrive.

    Alerts are deduplicated in Spark's state store, which keeps no state for valid rows.
    """
    alerts_df = find_rule_violations(raw_df).dropDuplicates()
    writer = alerts_df.writeStream.format("parquet").option(
        "path", f"{destination}/{BAR_ALERTS}"
    )
    return start(writer, destination, BAR_ALERTS, interval)
