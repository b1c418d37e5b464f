"""Profile very large tables by shuffling sketches and partial aggregates instead of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    substring,
    trunc,
    xxhash64,
)

from quotemart.functions.clock import utc_date
from quotemart.operators.frames import union_with_tag
from quotemart.schemas import EXTRACTED_AT
from quotemart.sources.inputs import literal_rows

# 2^14 registers give a standard error of 0.8 percent for about 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def estimate_return_quantiles(
    report: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate daily return quantiles per sector and month, with rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx(
        "daily_return", [p / 100 for p in percentiles], accuracy
    )
    return (
        report.where(isnotnull("daily_return"))
        .groupBy("sector", trunc("trade_date", "month").alias("month_start"))
        .agg(count("*").alias("observations"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p:02}": col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def profile_price_logs(price_logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct symbols and sessions per log and extraction month.

    The 'all' period merges the monthly HyperLogLog sketches, so each log is scanned only once.
    """
    combined_logs = union_with_tag(price_logs, "table_name")
    month = trunc(utc_date(EXTRACTED_AT), "month")
    monthly_sketches = combined_logs.groupBy("table_name", month.alias("month")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("symbols"),
        hll_sketch_agg(xxhash64("symbol", "trade_date"), _HLL_LG_CONFIG_K).alias(
            "sessions"
        ),
    )
    placeholder_rows = literal_rows(
        combined_logs.sparkSession,
        [(name, 0) for name in price_logs],
        "table_name string, rows bigint",
    )
    year_and_month = substring(col("month").cast("string"), 1, 7)
    periods = array_compact(array(year_and_month, lit("all")))
    return (
        monthly_sketches.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("period", explode(periods))
        .groupBy("table_name", "period")
        .agg(
            F.sum("rows").alias("raw_rows"),
            hll_sketch_estimate(hll_union_agg("symbols", True)).alias("approx_symbols"),
            hll_sketch_estimate(hll_union_agg("sessions", True)).alias(
                "approx_sessions"
            ),
        )
    )


def find_heavy_hitters(price_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the symbols that account for at least ``min_share`` of the rows extracted in a UTC month.

    An extract's rows are colocated, so partial aggregation shrinks the log about 100x before the
    shuffle. That is cheap enough that no sketch is needed, so ``approx_rows`` is actually exact.
    """
    month = trunc(utc_date(EXTRACTED_AT), "month").alias("month_start")
    counts = price_log.groupBy(month, "symbol").agg(count("*").alias("approx_rows"))
    monthly_totals = counts.groupBy("month_start").agg(
        F.sum("approx_rows").alias("month_rows")
    )
    return (
        counts.join(broadcast(monthly_totals), "month_start")
        .where(col("approx_rows") / col("month_rows") >= min_share)
        .select("month_start", "symbol", "month_rows", "approx_rows")
    )
