"""Diagnostics for feed and loader problems that row-level checks cannot detect."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    struct,
    translate,
    trim,
    when,
)

from quotemart.functions.windows import (
    ticker_window,
    preceding_window,
    cumulative_window,
)
from quotemart.operators.frames import join_aggregate
from quotemart.schemas import BAR_KEY, EXTRACTED_AT
from quotemart.sources.scratch import materialize


def find_stale_price_runs(bars: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Find runs of sessions with an identical close, which suggest a trading halt or a stale feed.

    Most runs are a single bar, so grouping by run would hold nearly every bar in memory. Instead,
    the start of each run is forward-filled and only the run's last bar is returned.
    """
    close = col("close_price")
    window = ticker_window()
    traded_count = count_if(col("volume") > 0)
    run_start = struct(
        "trade_date",
        count("*").over(preceding_window(window)).alias("sessions"),
        traded_count.over(preceding_window(window)).alias("traded"),
    )
    return (
        bars.withColumns(
            {
                "_start": when(~close.eqNullSafe(lag(close).over(window)), run_start),
                "_is_last": ~close.eqNullSafe(lead(close).over(window)),
                "_sessions": count("*").over(cumulative_window(window)),
                "_traded": traded_count.over(cumulative_window(window)),
            }
        )
        .withColumn(
            "_start", last("_start", ignorenulls=True).over(cumulative_window(window))
        )
        .where(col("_is_last") & close.isNotNull())
        .select(
            "ticker",
            "close_price",
            col("_start.trade_date").alias("first_date"),
            col("trade_date").alias("last_date"),
            (col("_sessions") - col("_start.sessions")).alias("sessions"),
            (col("_traded") - col("_start.traded")).alias("sessions_with_volume"),
        )
        .where(col("sessions") >= min_sessions)
    )


def repeated_extracts(price_log: DataFrame) -> DataFrame:
    """Find extracts that were loaded more than once, i.e. those with every session duplicated."""
    extract_key = ("symbol", EXTRACTED_AT)
    return (
        price_log.groupBy(*extract_key, "trade_date")
        .agg(count("*").alias("copies"))
        .groupBy(*extract_key)
        .agg(count("*").alias("sessions"), F.min("copies").alias("times_loaded"))
        .where(col("times_loaded") > 1)
    )


def symbol_aliases(bars: DataFrame) -> DataFrame:
    """Find tickers that differ from another only in case or padding, and compare their closes.

    The models treat these variants as distinct tickers, which splits a company's history. The
    variant with the most sessions is the main ticker, and each alias is compared only with it.
    """
    closes = materialize(bars.select(*BAR_KEY, "close_price"), "closes")
    normalized_ticker = translate(
        trim("ticker"), string.ascii_lowercase, string.ascii_uppercase
    )
    tickers = closes.groupBy("ticker", normalized_ticker.alias("plain")).agg(
        count("*").alias("sessions")
    )
    most_frequent_ticker = F.min(struct(-col("sessions"), "ticker"))["ticker"]
    main_tickers = tickers.groupBy("plain").agg(
        most_frequent_ticker.alias("main_ticker")
    )
    aliases = join_aggregate(tickers, main_tickers, ["plain"]).where(
        "ticker != main_ticker"
    )
    main_closes = closes.toDF("main_ticker", "trade_date", "main_close")
    return (
        closes.join(aliases, "ticker")
        .join(main_closes, ["main_ticker", "trade_date"], "left")
        .groupBy("ticker", "main_ticker", "sessions")
        .agg(
            count_if(col("close_price") == col("main_close")).alias("closes_agreeing"),
            count_if(col("close_price") != col("main_close")).alias("closes_differing"),
        )
    )
