"""Exact return correlations within each industry: top peers and co-movement groups."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from quotemart.operators.components import connected_components
from quotemart.operators.frames import join_aggregate
from quotemart.operators.market import MIN_OBSERVATIONS, filter_non_constant_series
from quotemart.operators.tiles import BLOCK_SIZE, Tile, to_matrix, compare_in_tiles
from quotemart.session import register_pickle_by_value
from quotemart.sources.scratch import materialize

register_pickle_by_value(__name__)

# A variance below this fraction of its sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_TOLERANCE = 1e-4


def correlated_peers(
    series: DataFrame,
    companies: DataFrame,
    peers: int = 5,
    min_shared: int = MIN_OBSERVATIONS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each company's top peers in its industry, ranked by return correlation.

    Correlations use the dates on which both have a return and require at least ``min_shared``.
    """
    top_peers_per_tile = compare_in_tiles(
        companies.select("industry", "ticker"),
        filter_non_constant_series(series, min_shared),
        ["industry"],
        partial(_find_top_peers, peers=peers, min_shared=min_shared),
        "ticker string, peer_ticker string, industry string, "
        "shared_sessions bigint, correlation double",
        block_size,
    )
    rank_window = Window.partitionBy("ticker").orderBy(
        desc("correlation"), "peer_ticker"
    )
    return top_peers_per_tile.select(
        "ticker",
        row_number().over(rank_window).alias("position"),
        *top_peers_per_tile.columns[1:],
    ).where(col("position") <= peers)


def comovement_groups(
    series: DataFrame,
    companies: DataFrame,
    threshold: float = 0.85,
    min_shared: int = MIN_OBSERVATIONS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group each industry's tickers into connected components of the high-correlation graph.

    Each ticker gets its component's minimum ticker as ``group_id``, the component size and its own
    degree as ``links``. Tiles emit one edge per ticker rather than one per correlated pair, so a
    large clique produces no more rows than a chain.
    """
    series = materialize(series, "series")
    local_components = materialize(
        compare_in_tiles(
            companies.select("industry", "ticker"),
            filter_non_constant_series(series, min_shared),
            ["industry"],
            partial(_find_local_components, threshold=threshold, min_shared=min_shared),
            "node string, root string, links bigint",
            block_size,
        ),
        "links",
    )
    roots = connected_components(
        local_components.where("root < node").select("node", "root")
    )
    members = (
        series.select(col("ticker").alias("node"), col("ticker").alias("root"))
        .unionByName(roots)
        .withColumn("links", lit(0))
        .unionByName(local_components)
        .groupBy(col("node").alias("ticker"))
        .agg(F.min("root").alias("group_id"), F.sum("links").alias("links"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_aggregate(members, group_sizes, ["group_id"]).select(
        "ticker", "group_id", "group_size", "links"
    )


def _compute_correlations(tile: Tile, min_shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the left-by-right matrices of Pearson correlations and shared date counts.

    Correlations use shared dates only. Ineligible pairs (self-pairs, too few shared dates or an
    undefined correlation) get ``-inf``.
    """
    returns = to_matrix(tile.series, missing=np.nan)
    valid_mask = np.isfinite(returns).astype(float)
    centred = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    x = centred[tile.left]
    mask_x = valid_mask[tile.left]
    y = centred[tile.right].T
    mask_y = valid_mask[tile.right].T

    shared_counts = mask_x @ mask_y
    sum_x, sum_y = x @ mask_y, mask_x @ y
    sum_sq_x = (x * x) @ mask_y
    sum_sq_y = mask_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / shared_counts
        sq_dev_y = sum_sq_y - sum_y**2 / shared_counts
        correlation = (x @ y - sum_x * sum_y / shared_counts) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    has_overlap = shared_counts >= min_shared
    is_unstable = (sq_dev_x <= _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y <= _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for row in np.flatnonzero((has_overlap & is_unstable).any(axis=1)):
        columns = np.flatnonzero(has_overlap[row] & is_unstable[row])
        correlation[row, columns] = _two_pass_correlations(
            returns[tile.left[row]], returns[tile.right[columns]]
        )

    correlation = np.where(
        has_overlap & np.isfinite(correlation), correlation.clip(-1, 1), -np.inf
    )
    if tile.is_diagonal:
        correlation = np.minimum(correlation, correlation.T)
        np.fill_diagonal(correlation, -np.inf)
    return correlation, shared_counts.astype(np.int64)


def _two_pass_correlations(target: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``target`` with each of ``others``, centring per pair; NaN if either is constant."""
    pairs = np.where(
        np.isnan(target + others), np.nan, np.broadcast_arrays(target, others)
    )
    both_vary = (np.nanmin(pairs, axis=2) < np.nanmax(pairs, axis=2)).all(axis=0)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return (x * y).sum(axis=1) / np.where(both_vary, denominator, np.nan)


def _find_top_peers(tile: Tile, peers: int, min_shared: int) -> pd.DataFrame:
    """Return each ticker's most correlated peers from the opposite block of the tile."""
    correlation, shared_counts = _compute_correlations(tile, min_shared)
    directions = [(tile.left, tile.right, correlation, shared_counts)]
    if not tile.is_diagonal:
        directions.append(
            (tile.right, tile.left, correlation.T.copy(), shared_counts.T)
        )

    matches = []
    for ticker_idx, candidate_idx, scores, sessions in directions:
        rows = np.arange(len(ticker_idx))
        for _ in range(peers):
            # argmax returns the first maximum, so ties resolve to the smallest ticker.
            best = scores.argmax(axis=1)
            matches.append(
                (
                    ticker_idx,
                    candidate_idx[best],
                    sessions[rows, best],
                    scores[rows, best],
                )
            )
            scores[rows, best] = -np.inf
    ticker_idx, peer_idx, sessions, top_scores = map(np.concatenate, zip(*matches))
    return pd.DataFrame(
        {
            "ticker": tile.tickers[ticker_idx],
            "peer_ticker": tile.tickers[peer_idx],
            "industry": tile.series["industry"].iat[0],
            "shared_sessions": sessions,
            "correlation": top_scores,
        }
    )[np.isfinite(top_scores)]


def _find_local_components(
    tile: Tile, threshold: float, min_shared: int
) -> pd.DataFrame:
    """Return each linked ticker's degree and component root (minimum ticker) within the tile."""
    rows, columns = np.nonzero(_compute_correlations(tile, min_shared)[0] >= threshold)
    src, dst = tile.left[rows], tile.right[columns]
    if not tile.is_diagonal:
        src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])

    roots = np.arange(len(tile.series))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    degrees = np.bincount(src, minlength=len(roots))
    components = pd.DataFrame(
        {"node": tile.tickers, "root": tile.tickers[roots], "links": degrees}
    )
    return components[degrees > 0]
