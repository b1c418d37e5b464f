"""Valuation, margin and growth metrics from company profiles, ranked within each industry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, ceil, col, count, floor, isnotnull, when

from quotemart.functions.parsing import MONEY_PARSER
from quotemart.functions.windows import cumulative_window, unbounded_window
from quotemart.operators.frames import join_aggregate
from quotemart.schemas import EXTRACTED_AT
from quotemart.sources.scratch import materialize

# API fields for multiples, payouts, margins, returns and growth.
VALUATION_METRICS = (
    *("PERatio", "ForwardPE", "PEGRatio", "PriceToBook", "PriceToSales"),
    *("DividendYield", "PayoutRatio", "ProfitMargin", "OperatingMargin"),
    *("ReturnOnAssets", "ReturnOnEquity", "RevenueGrowth", "EarningsGrowth"),
)

_PEER_GROUP_KEY = ["metric", "industry"]


def get_current_metrics(
    raw_profiles: DataFrame,
    companies: DataFrame,
    metric_names: Sequence[str] = VALUATION_METRICS,
) -> DataFrame:
    """Return one row per company and parseable metric in its current profile.

    Missing values are never filled from older profiles.
    """
    available_columns = {name.lower() for name in raw_profiles.columns}
    metric_exprs = [
        name if name.lower() in available_columns else f"string(NULL) AS {name}"
        for name in metric_names
    ]
    return (
        raw_profiles.selectExpr("symbol AS ticker", EXTRACTED_AT, *metric_exprs)
        .join(
            companies.select("ticker", EXTRACTED_AT, "industry"),
            ["ticker", EXTRACTED_AT],
        )
        .unpivot(["ticker", "industry"], list(metric_names), "metric", "text")
        .groupBy("ticker", *_PEER_GROUP_KEY)
        .agg(F.max(MONEY_PARSER.parse("text")).alias("value"))
        .where(isnotnull("value"))
    )


def with_peer_stats(metrics_df: DataFrame) -> DataFrame:
    """Add the number of ``peers`` in the industry, their exact median and the row's percentile.

    One industry can hold a third of the market. To avoid skew, values are ranked in parallel within
    narrow buckets, and only the bucket counts go to a single partition.
    """
    metrics_df = materialize(metrics_df, "figures")
    # Buckets are about 6% wide and preserve the sort order of the values.
    bucket = floor(16 * asinh(col("value").cast("double") * 1000)).alias("band")
    value_counts = (
        metrics_df.dropna()
        .groupBy(*_PEER_GROUP_KEY, bucket, "value")
        .agg(count("*").alias("equal"))
    )
    peer_group_window = Window.partitionBy(*_PEER_GROUP_KEY).orderBy("band")
    bucket_counts = value_counts.groupBy(*_PEER_GROUP_KEY, "band").agg(
        F.sum("equal").alias("size")
    )
    bucket_counts = bucket_counts.withColumns(
        {
            "below_band": F.sum("size").over(cumulative_window(peer_group_window))
            - col("size"),
            "peers": F.sum("size").over(unbounded_window(peer_group_window)),
        }
    )
    bucket_window = cumulative_window(
        Window.partitionBy(*_PEER_GROUP_KEY, "band").orderBy("value")
    )
    ranked_df = value_counts.join(bucket_counts, [*_PEER_GROUP_KEY, "band"]).withColumn(
        "last_rank", col("below_band") + F.sum("equal").over(bucket_window)
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("last_rank") >= rank, col("value")))

    midpoint = col("peers") / 2
    median = (value_at_rank(ceil(midpoint)) + value_at_rank(floor(midpoint) + 1)).cast(
        "double"
    ) / 2
    medians = ranked_df.groupBy(*_PEER_GROUP_KEY).agg(median.alias("peer_median"))
    peer_stats = join_aggregate(ranked_df, medians, _PEER_GROUP_KEY)
    return join_aggregate(
        metrics_df, peer_stats, [*_PEER_GROUP_KEY, "value"], "left"
    ).selectExpr(
        *metrics_df.columns,
        "peers",
        "peer_median",
        "(last_rank - equal / 2) / peers AS percentile",
    )
