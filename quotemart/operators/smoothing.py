"""Exponentially weighted averages and volatility."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt

from quotemart.functions.prices import SESSIONS_PER_YEAR
from quotemart.schemas import BAR_KEY


def _apply_exponential_smoothing(
    df: DataFrame, alphas: Mapping[str, float]
) -> DataFrame:
    """Replace each column in ``alphas`` with its per-ticker EWMA. Nulls leave the average unchanged."""

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*carryover, batch])
            ticker_codes, _ = pd.factorize(table["ticker"].to_pandas())
            for name, alpha in alphas.items():
                by_ticker = table[name].to_pandas().groupby(ticker_codes)
                means = by_ticker.ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
                column = pa.array(means.droplevel(0).sort_index())
                table = table.set_column(table.column_names.index(name), name, column)
            (smoothed,) = table.slice(len(carryover)).combine_chunks().to_batches()
            carryover = [smoothed.slice(len(smoothed) - 1).cast(batch.schema)]
            yield smoothed

    sorted_df = df.repartition("ticker").sortWithinPartitions(*BAR_KEY)
    return sorted_df.mapInArrow(smooth_partition, df.schema.toNullable())


def exponential_trend(
    returns: DataFrame, spans: tuple[int, ...] = (30, 50), decay: float = 0.94
) -> DataFrame:
    """Compute exponential moving averages of the close price and exponentially weighted volatility.

    The recurrence extends back to a ticker's first bar, which no window frame can express. Bars are
    streamed through Python in date order, one batch at a time, and each batch is seeded with the
    previous batch's last smoothed row. Memory use is independent of ticker count and history length.
    """
    ema_alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    inputs = returns.select(
        *BAR_KEY,
        *(col("close_price").cast("double").alias(name) for name in ema_alphas),
        (col("daily_return") * col("daily_return")).alias("variance"),
    )
    return (
        _apply_exponential_smoothing(inputs, {**ema_alphas, "variance": 1 - decay})
        .withColumn("ewma_volatility", sqrt(col("variance") * SESSIONS_PER_YEAR))
        .drop("variance")
    )
