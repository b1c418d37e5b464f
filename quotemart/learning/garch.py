"""Per-ticker GARCH(1,1) volatility models with variance targeting."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotemart.functions.prices import SESSIONS_PER_YEAR
from quotemart.operators.market import filter_nonzero_series
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PERSISTENCE = 0.999

# The likelihood can have several local maxima, so run a coarse grid search, then refine locally.
_COARSE_GRID = np.array([(a, b) for a in range(20) for b in range(20 - a)]) / 20
_NEIGHBOUR_OFFSETS = np.array(list(itertools.product((0, -1, 1, -2, 2), repeat=2)))
_REFINEMENT_STEPS = (0.02, 0.008, 0.003, 0.001)
_TICKER_BATCH_SIZE = 64


def fit_garch(series_df: DataFrame, min_observations: int = 100) -> DataFrame:
    """Fit alpha and beta per ticker, with their log-likelihood and the next session's volatility.

    The variance is initialised to the mean squared return v and updated as
    ``v * (1 - alpha - beta) + alpha * return^2 + beta * variance``.
    """
    return filter_nonzero_series(series_df, min_observations).mapInPandas(
        _fit_batches,
        "ticker string, observations bigint, mean_square double, alpha double, beta double, "
        "log_likelihood double, next_volatility double",
    )


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _TICKER_BATCH_SIZE):
            yield _fit(batch.iloc[start : start + _TICKER_BATCH_SIZE])


def _fit(series_pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit a batch of tickers together so that each step of the recursion is vectorised in NumPy."""
    series_pdf = series_pdf.iloc[
        np.argsort(-series_pdf["returns"].map(len).to_numpy(), kind="stable")
    ]
    squared_returns = [returns**2 for returns in series_pdf["returns"]]
    ticker_idx = np.arange(len(series_pdf))

    def select_best(
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        likelihood, variance = _evaluate_likelihood(
            squared_returns, candidates[..., 0], candidates[..., 1]
        )
        best_idx = ticker_idx, likelihood.argmax(axis=1)
        return candidates[best_idx], likelihood[best_idx], variance[best_idx]

    best_params, likelihood, variance = select_best(
        np.tile(_COARSE_GRID, (len(series_pdf), 1, 1))
    )
    for step in _REFINEMENT_STEPS:
        centre = best_params[:, np.newaxis]
        neighbours = (centre + step * _NEIGHBOUR_OFFSETS).round(6).clip(min=0)
        is_feasible = neighbours.sum(axis=2, keepdims=True) <= MAX_PERSISTENCE
        best_params, likelihood, variance = select_best(
            np.where(is_feasible, neighbours, centre)
        )

    return pd.DataFrame(
        {
            "ticker": series_pdf["ticker"],
            "observations": [len(values) for values in squared_returns],
            "mean_square": [values.mean() for values in squared_returns],
            "alpha": best_params[:, 0],
            "beta": best_params[:, 1],
            "log_likelihood": likelihood,
            "next_volatility": np.sqrt(SESSIONS_PER_YEAR * variance),
        }
    )


def _evaluate_likelihood(
    squared_returns: list[np.ndarray], alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and next variance for each ticker and candidate.

    ``squared_returns`` must be sorted by descending length.
    """
    lengths = np.array([len(values) for values in squared_returns])
    is_active = np.arange(lengths[0]) < lengths[:, np.newaxis]
    padded = np.zeros(is_active.shape)
    padded[is_active] = np.concatenate(squared_returns)

    variance = np.array([[values.mean()] for values in squared_returns]) * np.ones_like(
        alpha
    )
    omega = variance * (1 - alpha - beta)
    deviance = np.zeros_like(variance)
    for t, count in enumerate(is_active.sum(axis=0)):
        squared_return = padded[:count, t, np.newaxis]
        current_var = variance[:count]
        deviance[:count] += (
            np.log(2 * np.pi * current_var) + squared_return / current_var
        )
        variance[:count] = (
            omega[:count] + alpha[:count] * squared_return + beta[:count] * current_var
        )
    return -0.5 * deviance, variance
