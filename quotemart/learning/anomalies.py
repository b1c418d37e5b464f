"""Anomaly detection for bars that look like data errors but may pass every rule-based check.

A bar whose four prices are all 100 times too high is internally consistent. It can only be
detected by comparing it with neighbouring bars and with its ticker's baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    log10,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from quotemart.functions.clock import utc_date
from quotemart.functions.prices import bar_error_conditions
from quotemart.functions.rows import any_of
from quotemart.functions.windows import ticker_window
from quotemart.schemas import BAR_KEY, EXTRACTED_AT, PRICES
from quotemart.sources.scratch import materialize

MEASURES = ("price_level", "day_range", "open_to_close", "volume_level")
NOT_POSITIVE = "price_not_positive"

# Number of bars at which a ticker's own statistics and the market prior have equal weight.
_PRIOR_BARS = 20
_NEIGHBOURS = 3
_MIN_SPREAD = 1e-3
_EXTREME_SPREADS = 1e4


def score_bars(bars: DataFrame) -> DataFrame:
    """Return every bar with an anomaly ``score``, its market-wide ``rank`` and the main ``reason``.

    Each bar has four measures. The baseline is the per-ticker median and upper spread of each,
    shrunk towards the market average when the history is short. The score is log10(1 + d), where
    d is the distance above those medians in spreads, so 1 is a strong outlier and 2 an extreme
    one. Stock splits score low because a persistent level shift also moves the rolling median.
    ``breaks_fixed_rule`` flags the bars that the rule-based checks already catch. A non-positive
    price always scores as extreme, regardless of neighbouring bars.
    """
    measures_df = materialize(_compute_measures(bars), "bar-measures")
    excess = {
        name: greatest(
            (col(name) - col(f"{name}_median")) / col(f"{name}_spread"), lit(0.0)
        )
        for name in MEASURES
    }
    excess[NOT_POSITIVE] = when(col(NOT_POSITIVE), _EXTREME_SPREADS).otherwise(0.0)
    distance = sqrt(sum(value * value for value in excess.values()))
    max_excess = greatest(
        *(
            struct(excess[name].alias("size"), lit(name).alias("name"))
            for name in excess
        )
    )
    scored_df = materialize(
        measures_df.join(_compute_baselines(measures_df), "ticker").select(
            *BAR_KEY,
            "close_price",
            F.round(log10(1 + distance), 4).alias("score"),
            when(distance > 0, max_excess["name"]).alias("reason"),
            "breaks_fixed_rule",
        ),
        "bar-scores",
    )
    return scored_df.join(broadcast(_rank_scores(scored_df)), "score").select(
        *BAR_KEY, "close_price", "score", "rank", "reason", "breaks_fixed_rule"
    )


def _compute_measures(bars: DataFrame) -> DataFrame:
    """Compute the log-scale measures. Each is null if its inputs are missing or non-positive."""

    def log(name: str) -> Column:
        return F.log(col(name).cast("double"))

    def rolling_median_deviation(name: str) -> Column:
        window = ticker_window().rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
        values = sort_array(collect_list(name).over(window))
        return F.abs(col(name) - get(values, (size(values) / 2).cast("int")))

    error_conditions = bar_error_conditions(utc_date(EXTRACTED_AT)).values()
    return bars.withColumns(
        {"log_close": log("close_price"), "log_volume": log("volume")}
    ).select(
        *BAR_KEY,
        "close_price",
        coalesce(any_of(error_conditions), lit(False)).alias("breaks_fixed_rule"),
        (least(*PRICES) <= 0).alias(NOT_POSITIVE),
        rolling_median_deviation("log_close").alias("price_level"),
        F.abs(log("high_price") - log("low_price")).alias("day_range"),
        F.abs(col("log_close") - log("open_price")).alias("open_to_close"),
        rolling_median_deviation("log_volume").alias("volume_level"),
    )


def _compute_baselines(measures_df: DataFrame) -> DataFrame:
    """Compute each measure's median and spread (p90 - p50) per ticker, shrunk to the market."""
    percentiles = [percentile_approx(name, [0.5, 0.9]).alias(name) for name in MEASURES]
    stats_df = materialize(
        measures_df.groupBy("ticker").agg(count("*").alias("bars"), *percentiles),
        "ticker-habits",
    )
    stats = {}
    for name in MEASURES:
        stats[f"{name}_median"] = col(name)[0]
        stats[f"{name}_spread"] = col(name)[1] - col(name)[0]
    priors = stats_df.agg(
        *(F.round(avg(value), 6).alias(n) for n, value in stats.items())
    ).first()

    def shrink_to_prior(name: str) -> Column:
        prior = priors[name] or 0.0
        weight = col("bars") / (col("bars") + _PRIOR_BARS)
        value = coalesce(weight * stats[name] + (1 - weight) * prior, lit(prior))
        return greatest(value, lit(_MIN_SPREAD)).alias(name)

    return stats_df.select("ticker", *map(shrink_to_prior, stats))


def _rank_scores(scored_df: DataFrame) -> DataFrame:
    """Rank the distinct scores. They are below 6 with four decimals, so at most 60,000 rows."""
    counts_df = scored_df.groupBy("score").agg(count("*").alias("bars"))
    cumulative_count = F.sum("bars").over(Window.orderBy(desc("score")))
    return counts_df.select("score", (cumulative_count - col("bars") + 1).alias("rank"))
