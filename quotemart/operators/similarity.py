"""Market-wide similarity search over return series using locality-sensitive hashing (LSH).

Random hyperplanes (Charikar, 2002) hash each series to a 128-byte sketch. Each band buckets the
sketches by a subset of their bits, so only the sketches are shuffled once per band. Pairs in the
same bucket with a small Hamming distance between their full sketches are then joined to their
series to compute the exact cosine similarity. False negatives are possible; false positives are not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode,
    sqrt,
    transform,
)

from quotemart.functions.rows import select_evaluated_once
from quotemart.operators.market import MIN_OBSERVATIONS, filter_nonzero_series
from quotemart.operators.tiles import BLOCK_SIZE, Tile, to_matrix, compare_in_tiles
from quotemart.session import register_pickle_by_value
from quotemart.sources.scratch import materialize

register_pickle_by_value(__name__)

SKETCH_BITS = 1024


def compute_lsh_bands(
    num_tickers: int, threshold: float, miss_rate: float, bucket_size: int
) -> tuple[int, int]:
    """Return the bits per band and number of bands for the target bucket size and miss rate."""
    bits_per_band = max(1, math.ceil(math.log2(max(num_tickers, 1) / bucket_size)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits_per_band
    if collision_prob == 1:
        return bits_per_band, 1
    return bits_per_band, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def find_similar_pairs(
    series: DataFrame,
    threshold: float = 0.85,
    miss_rate: float = 0.005,
    min_observations: int = MIN_OBSERVATIONS,
    bucket_size: int = 256,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find ticker pairs whose return series have a cosine similarity of at least ``threshold``.

    Missing dates count as zero. A pair exactly at the threshold is missed with probability
    ``miss_rate``; more similar pairs are missed less often.
    """
    series = materialize(filter_nonzero_series(series, min_observations), "series")
    bits_per_band, num_bands = compute_lsh_bands(
        series.count(), threshold, miss_rate, bucket_size
    )
    band_bits = np.random.default_rng(seed).integers(
        SKETCH_BITS, size=(num_bands, bits_per_band)
    )
    sketch_fn = partial(_compute_sketches, band_bits=band_bits, seed=seed)
    sketches = materialize(
        series.mapInPandas(
            sketch_fn, "ticker string, sketch binary, buckets array<long>"
        ),
        "sketches",
    )
    # Cap the normalized Hamming distance at five standard deviations above its expected value for
    # a pair at the threshold.
    expected_distance = math.acos(threshold) / math.pi
    max_distance = expected_distance + 5 * math.sqrt(
        expected_distance * (1 - expected_distance) / SKETCH_BITS
    )
    candidates = compare_in_tiles(
        sketches.select(posexplode("buckets").alias("band", "bucket"), "ticker"),
        sketches.drop("buckets"),
        ["band", "bucket"],
        partial(
            _find_candidate_pairs, band_bits=band_bits, most_differing=max_distance
        ),
        "ticker_a string, ticker_b string",
        block_size,
    )
    norm = sqrt(_array_sum(transform("returns", lambda value: value * value)))
    vectors = series.select("ticker", map_from_arrays("days", "returns"), norm)
    products = map_zip_with("a", "b", lambda _, a, b: coalesce(a * b, lit(0.0)))
    cosine = _array_sum(map_values(products)) / col("norm_a") / col("norm_b")
    return (
        candidates.join(vectors.toDF("ticker_a", "a", "norm_a"), "ticker_a")
        .join(vectors.toDF("ticker_b", "b", "norm_b"), "ticker_b")
        .select(
            "ticker_a",
            "ticker_b",
            select_evaluated_once(similarity=least(cosine, lit(1.0))),
        )
        .where(col("similarity") >= threshold)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_sketches(
    batches: Iterator[pd.DataFrame], band_bits: np.ndarray, seed: int
) -> Iterator[pd.DataFrame]:
    """Compute each series' sketch and buckets. Seeding by day gives all tasks the same hyperplanes."""
    for series in batches:
        calendar = np.unique(np.concatenate(series["days"].to_numpy()))
        generators = (
            np.random.default_rng([seed, day]) for day in calendar.astype(np.uint32)
        )
        hyperplanes = np.array(
            [generator.standard_normal(SKETCH_BITS) for generator in generators]
        )
        sketch_bits = to_matrix(series, calendar) @ hyperplanes > 0
        buckets = [
            sketch_bits[:, band] @ (1 << np.arange(len(band))) for band in band_bits
        ]
        yield pd.DataFrame(
            {
                "ticker": series["ticker"],
                "sketch": list(map(bytes, np.packbits(sketch_bits, axis=1))),
                "buckets": list(np.stack(buckets, axis=1)),
            }
        )


def _find_candidate_pairs(
    tile: Tile, band_bits: np.ndarray, most_differing: float
) -> pd.DataFrame:
    """Return the tile's pairs within the Hamming distance limit that no earlier band has emitted."""
    packed = np.frombuffer(b"".join(tile.series["sketch"]), np.uint8)
    sketch_bits = np.unpackbits(packed).reshape(-1, SKETCH_BITS)
    signs = 2 * sketch_bits.astype(np.float32) - 1
    is_candidate = signs[tile.left] @ signs[tile.right].T >= SKETCH_BITS * (
        1 - 2 * most_differing
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if tile.is_diagonal else is_candidate
    )
    idx_a, idx_b = np.sort([tile.left[rows], tile.right[columns]], axis=0)
    for band in band_bits[: tile.series["band"].iat[0]]:
        buckets = sketch_bits[:, band] @ (1 << np.arange(len(band)))
        no_collision = buckets[idx_a] != buckets[idx_b]
        idx_a = idx_a[no_collision]
        idx_b = idx_b[no_collision]
    return pd.DataFrame(
        {"ticker_a": tile.tickers[idx_a], "ticker_b": tile.tickers[idx_b]}
    )
