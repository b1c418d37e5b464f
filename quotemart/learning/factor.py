"""First principal component of the returns of all tickers.

The standardised return matrix has one row per ticker and one column per date. Only the number of
tickers grows with the market, so the eigendecomposition uses the date-by-date Gram matrix, whose
size is bounded by the calendar. Tasks compute partial sums, and the driver decomposes the total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from quotemart.operators.market import MIN_OBSERVATIONS, filter_non_constant_series
from quotemart.operators.tiles import to_matrix
from quotemart.session import register_pickle_by_value
from quotemart.sources.inputs import literal_rows
from quotemart.sources.scratch import materialize

register_pickle_by_value(__name__)

_SCHEMA = "ticker string, observations bigint, loading double, explained_share double"


def compute_pca_loadings(
    series: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute each ticker's first-component loading and that component's explained variance ratio.

    Returns are standardised per ticker, and missing dates are filled with zero. The loadings have
    unit L2 norm, and their sign is chosen so that their sum is non-negative.
    """
    series = materialize(filter_non_constant_series(series, min_observations), "series")
    days = series.select(explode("days")).distinct().collect()
    if not days:
        return literal_rows(series.sparkSession, [], _SCHEMA)
    calendar = np.sort([day for (day,) in days])
    gram, date_sums = _gram_matrix(series, calendar)
    eigvals, eigvecs = np.linalg.eigh(gram)
    top_eigval = eigvals[-1]
    eigval_sum = np.trace(gram)
    top_eigvec = eigvecs[:, -1] * (1 if date_sums @ eigvecs[:, -1] >= 0 else -1)

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "ticker": batch["ticker"],
                    "observations": batch["days"].map(len),
                    "loading": _standardise_returns(batch, calendar)
                    @ top_eigvec
                    / np.sqrt(top_eigval),
                    "explained_share": top_eigval / eigval_sum,
                }
            )

    return series.mapInPandas(compute_loadings, _SCHEMA)


def _standardise_returns(series: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    returns = to_matrix(series, calendar, missing=np.nan)
    centred = returns - np.nanmean(returns, axis=1, keepdims=True)
    return np.nan_to_num(centred / np.nanstd(returns, axis=1, ddof=1, keepdims=True))


def _gram_matrix(
    series: DataFrame, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and the column sums of the z-score matrix Z in a single pass."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(calendar), len(calendar) + 1))
        for batch in batches:
            z = _standardise_returns(batch, calendar)
            sums += np.column_stack([z.T @ z, z.sum(axis=0)])
        yield pd.DataFrame({"day": calendar, "sums": list(sums)})

    daily_sums = (
        series.mapInPandas(compute_partial_sums, "day bigint, sums array<double>")
        .groupBy("day")
        .agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
        .collect()
    )
    totals = np.array(
        [row.sums.toArray() for row in sorted(daily_sums, key=lambda row: row.day)]
    )
    return totals[:, :-1], totals[:, -1]
