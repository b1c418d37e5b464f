"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from quotemart.functions.windows import cumulative_window
from quotemart.operators.frames import join_aggregate


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    For an even count, this is the mean of the two middle values.

    Spark's built-in exact median collects a whole group in one buffer. This function first uses a
    quantile sketch to bound the median. Values outside the bounds are only counted, on the map
    side, leaving about ``4 / accuracy`` of each group's values to sort.
    """
    # Use a struct as the join key so that groups with null keys still match their bounds.
    values_df = df.where(isnotnull(column)).select(
        struct(*keys).alias("group"), col(column).alias("value")
    )
    value, margin = col("value"), 2 / accuracy
    bounds_df = values_df.groupBy("group").agg(
        percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
        count("*").alias("size"),
    )
    lower_bound = col("bracket")[0]
    upper_bound = col("bracket")[1]
    side = when(value < lower_bound, -1).when(value > upper_bound, 1).otherwise(0)
    histogram_df = (
        join_aggregate(values_df, bounds_df, ["group"])
        .select("group.*", "size", "bracket", "value")
        .groupBy(
            *keys, "size", side.alias("side"), when(side == 0, value).alias("inside")
        )
        .agg(
            count("*").alias("count"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
    )
    rank_window = cumulative_window(Window.partitionBy(*keys).orderBy("least"))
    ranked_df = histogram_df.withColumn("last_rank", F.sum("count").over(rank_window))

    def get_value_at_rank(rank: Column) -> Column:
        # Rounding can put a middle value just outside the bounds, so use the nearest value there.
        nearest_value = when(col("side") < 0, col("most")).otherwise(col("least"))
        return F.min(when(col("last_rank") >= rank, nearest_value))

    half_size = col("size") / 2
    median = (
        get_value_at_rank(ceil(half_size)) + get_value_at_rank(floor(half_size) + 1)
    ) / 2
    return ranked_df.groupBy(*keys).agg(median.alias("median"))
