"""Cap-weighted price indices per sector and currency, rebalanced monthly on point-in-time data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    first,
    isnotnull,
    last_day,
    lead,
    lit,
    product,
    struct,
    trunc,
    when,
)

from quotemart.functions.prices import is_valid_return
from quotemart.functions.windows import (
    preceding_window,
    cumulative_window,
    unbounded_window,
)
from quotemart.operators.frames import join_aggregate, union_all
from quotemart.operators.history import with_profile_as_of

INDEX_KEY = ("sector", "currency")
BASE_LEVEL = 100.0


def compute_monthly_constituents(
    bars_df: DataFrame, company_versions_df: DataFrame
) -> DataFrame:
    """Return each index's constituents and their ``weight`` for the month from ``month_start``.

    A ticker qualifies if it traded in the previous month and had a positive market cap at the
    end of that month.
    """
    month_ends_df = bars_df.select(
        "ticker", last_day("trade_date").alias("trade_date")
    ).distinct()
    month_start = date_add("trade_date", 1).alias("month_start")
    # Use a struct as the join key so that a null sector or currency still matches its total.
    join_key = struct("profile.sector", "profile.currency", month_start).alias("basket")
    constituents_df = (
        with_profile_as_of(month_ends_df, company_versions_df)
        .select(
            join_key, "ticker", col("profile.market_cap").cast("double").alias("cap")
        )
        .where(col("cap") > 0)
    )
    totals_df = constituents_df.groupBy("basket").agg(F.sum("cap").alias("total"))
    joined_df = join_aggregate(constituents_df, totals_df, ["basket"])
    return joined_df.selectExpr("basket.*", "ticker", "cap / total AS weight")


def compute_index_levels(
    constituents_df: DataFrame, adjusted_df: DataFrame
) -> DataFrame:
    """Compute index levels from split-adjusted returns, for each date a constituent traded.

    Each bar contributes the change in its constituent's weighted month-to-date growth. A running
    sum of the changes carries non-trading constituents forward without needing a row for every
    constituent and date.
    """
    growth_factor = when(
        is_valid_return("adjusted_return"), 1 + col("adjusted_return")
    ).otherwise(1.0)
    ticker_month_window = Window.partitionBy("ticker", "month_start").orderBy(
        "trade_date"
    )
    prior_growth = coalesce(
        product(growth_factor).over(preceding_window(ticker_month_window)), lit(1.0)
    )
    changes_df = (
        adjusted_df.withColumn("month_start", trunc("trade_date", "month"))
        .withColumn("change", prior_growth * (growth_factor - 1))
        .join(constituents_df, ["ticker", "month_start"])
    )
    # Constituent rows have a null trade_date, so that group gives the month's constituent count.
    daily_changes_df = (
        union_all([changes_df, constituents_df])
        .groupBy(*INDEX_KEY, "month_start", "trade_date")
        .agg(
            F.sum(col("weight") * col("change")).alias("change"),
            count("*").alias("rows"),
        )
    )
    month_window = Window.partitionBy(*INDEX_KEY, "month_start").orderBy("trade_date")
    month_columns = {
        "constituents": first("rows").over(unbounded_window(month_window)),
        "growth": 1 + F.sum("change").over(cumulative_window(month_window)),
        "ends_month": lead("trade_date").over(month_window).isNull(),
    }
    history_window = preceding_window(
        Window.partitionBy(*INDEX_KEY).orderBy("trade_date")
    )
    prior_months_growth = product(when(col("ends_month"), col("growth"))).over(
        history_window
    )
    level = BASE_LEVEL * coalesce(prior_months_growth, lit(1.0)) * col("growth")
    return (
        daily_changes_df.withColumns(month_columns)
        .where(isnotnull("trade_date"))
        .select(*INDEX_KEY, "trade_date", "constituents", level.alias("index_level"))
    )
