"""General-purpose DataFrame union, join and aggregation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    first,
    isnull,
    lit,
    struct,
    when,
)

from quotemart.functions.rows import any_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_column`` that holds each row's source name."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a per-key aggregate on join keys that may be skewed.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small at runtime, and
    otherwise splits skewed partitions across tasks. The rebalance hint is needed because AQE
    skips skew handling for a join directly above an aggregate.
    """
    return df.join(aggregate_df.hint("rebalance"), list(keys), how)


def full_outer_join_as_structs(
    dfs: Mapping[str, DataFrame], keys: Iterable[str]
) -> DataFrame:
    """Full outer join DataFrames, nesting each one's non-key columns in a struct named after it.

    A regular join shuffles unless its inputs are partitioned by all join keys. This uses an
    aggregation instead, which only needs the inputs to be co-partitioned by one of the keys.
    """
    keys = list(keys)
    # A union only preserves its inputs' partitioning if the keys have no table qualifiers.
    key_aliases = {key: f"_{key}" for key in keys}

    def collect_structs(df: DataFrame, name: str) -> DataFrame:
        # Collect rows before the union, since Spark ignores bucketing if a scan only feeds a union.
        structs = collect_list(struct(*df.drop(*keys).columns)).over(
            Window.partitionBy(*keys)
        )
        return df.select(*keys, structs.alias(name)).withColumnsRenamed(key_aliases)

    null_key_side = when(any_of(map(isnull, key_aliases.values())), col("_side"))
    joined_df = (
        union_with_tag(
            {name: collect_structs(df, name) for name, df in dfs.items()}, "_side"
        )
        .groupBy(*key_aliases.values(), null_key_side)
        .agg(*(first(name, ignorenulls=True).alias(name) for name in dfs))
    )
    for name in dfs:
        joined_df = joined_df.withColumn(name, explode_outer(name))
    return joined_df.select(*key_aliases.values(), *dfs).toDF(*keys, *dfs)


def max_per_key(
    df: DataFrame, keys: Iterable[str], order_columns: Iterable[str]
) -> DataFrame:
    """Return each key with its lexicographically greatest ``order_columns``; nulls sort lowest.

    Map-side partial aggregation reduces even a hot key to one row per task before the shuffle.
    """
    keys = list(keys)
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_columns)).alias("_winner"))
    return max_df.select(*keys, "_winner.*")
