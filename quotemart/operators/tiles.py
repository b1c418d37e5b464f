"""Pairwise comparison of return series within groups, without materializing the pairs.

Each group is hashed into blocks of bounded size, and each pair of blocks forms a tile. One task
compares a tile's two blocks by matrix multiplication and emits only the required results, such as
the top five per row. A skewed group holding a third of the market thus becomes many evenly sized
tasks, series are shuffled instead of pairs, and every pair is still covered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotemart.operators.frames import join_aggregate
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# At this size, each of a tile's square matrices takes about 8 MB.
BLOCK_SIZE = 1_000


def to_matrix(
    series: pd.DataFrame, calendar: np.ndarray | None = None, missing: float = 0.0
) -> np.ndarray:
    """Build a series-by-day matrix of returns. ``calendar`` defaults to the days in ``series``."""
    days = np.concatenate(series["days"].to_numpy())
    calendar = np.unique(days) if calendar is None else calendar
    row_indices = np.repeat(np.arange(len(series)), series["days"].map(len))
    matrix = np.full((len(series), len(calendar)), missing)
    matrix[row_indices, np.searchsorted(calendar, days)] = np.concatenate(
        series["returns"].to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class Tile:
    """Return series sorted by ticker, with the row indices of the two blocks to compare."""

    series: pd.DataFrame
    left: np.ndarray
    right: np.ndarray

    @property
    def tickers(self) -> np.ndarray:
        return self.series["ticker"].to_numpy()

    @property
    def is_diagonal(self) -> bool:
        """Whether a block is being compared with itself."""
        return self.left is self.right


def compare_in_tiles(
    members: DataFrame,
    series: DataFrame,
    group_columns: Sequence[str],
    compare: Callable[[Tile], pd.DataFrame],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``compare`` to tiles that together cover each pair of a group's members exactly once.

    ``members`` has the group columns and ``ticker``; ``series`` has one row per ticker.
    """
    group_columns = list(group_columns)
    group_sizes = (
        members.groupBy(*group_columns)
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )
    num_blocks = ceil(col("size") / block_size)
    block_id = pmod(xxhash64("ticker"), num_blocks)
    block_assignments = join_aggregate(members, group_sizes, group_columns).select(
        *group_columns, "ticker", num_blocks.alias("blocks"), block_id.alias("block")
    )
    replicated_df = (
        block_assignments.join(series, "ticker")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )

    def compare_tile(key, pdf):
        low_block, high_block = key[-2:]
        pdf = pdf.sort_values("ticker", ignore_index=True)
        left = np.flatnonzero(pdf["block"] == low_block)
        right = (
            left
            if low_block == high_block
            else np.flatnonzero(pdf["block"] == high_block)
        )
        return (
            compare(Tile(pdf, left, right))
            if len(left) and len(right)
            else pd.DataFrame()
        )

    return replicated_df.groupBy(*group_columns, "low", "high").applyInPandas(
        compare_tile, schema
    )
