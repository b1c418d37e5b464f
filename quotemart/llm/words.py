"""Vectorised tokenisation and hashing of text batches, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 30x the text size, so batches are processed in chunks of this size.
CHUNK_BYTES = 1 << 19
# Added to each row's size so that row indices within a chunk fit in 16 bits.
_ROW_OVERHEAD_BYTES = 32

SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)

# Byte translation tables that map word delimiters to spaces.
_ALL_BYTES = [bytes([value]) for value in range(256)]
PRESERVE_CASE = b"".join(b" " if byte.isspace() else byte for byte in _ALL_BYTES)
LOWER_ASCII = PRESERVE_CASE.lower()
_ALPHANUMERIC = b"".join(
    b" " if b.isascii() and not b.isalnum() else b for b in _ALL_BYTES
)


class RaggedArray(NamedTuple):
    """Flattened variable-length rows, one per text: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def positions_in(self, index: pd.Index) -> RaggedArray:
        """Map values to their positions in ``index``, dropping values that are not found."""
        positions = index.get_indexer(self.values)
        return RaggedArray(positions, self.bounds).where(positions >= 0)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, one per value, within each row. Unsigned sums wrap on overflow."""
        return np.diff(prefix_sums(weights)[self.bounds])

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values) + 1, dtype=bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_new[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as signed for Spark."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a Spark array column in Arrow format. Null arrays become empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), prefix_sums(sizes))


class Words(NamedTuple):
    """Tokenised texts, as byte ranges into ``data``. ``bounds`` works as in ``RaggedArray``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> RaggedArray:
        return RaggedArray(hash_ranges(self.data, self.starts, self.ends), self.bounds)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield one or more consecutive slices of about ``CHUNK_BYTES``, never splitting a text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_columns: pa.Array
) -> pa.Array:
    """Apply ``func`` to each chunk of ``texts`` and any extra columns, concatenating the results."""
    results = (
        func(texts[chunk], *(column[chunk] for column in extra_columns))
        for chunk in iter_chunk_slices(texts)
    )
    return pa.concat_arrays(list(results))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their ``text`` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing newline. Null text is treated as empty."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    terminated = pc.binary_join_element_wise(filled, empty, newline)
    bounds = prefix_sums(pc.binary_length(terminated).to_numpy())
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
    )


def split_words(encoded: RaggedArray, translation_table: bytes) -> Words:
    """Apply the byte translation table and split the result into words on spaces."""
    # Pad so that the last word can be read eight bytes at a time.
    data = np.frombuffer(
        encoded.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, encoded.bounds))


def split_normalised_words(texts: pa.Array) -> Words:
    """Tokenise into lowercase words without punctuation, so matching ignores typography."""
    encoded = encode_utf8(pc.utf8_lower(texts))
    data = encoded.values.copy()
    lead_offsets = np.flatnonzero(data >= 0xC2)
    byte_pairs = data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1]
    # UTF-8 prefixes for sharp s (SS in uppercase), Latin-1 symbols, general and CJK punctuation.
    for mask, replacement in (
        (byte_pairs == 0xC39F, b"ss"),
        (byte_pairs >> 8 == 0xC2, b"  "),
        ((byte_pairs == 0xE280) | (byte_pairs == 0xE380), b"   "),
    ):
        for offset, byte in enumerate(replacement):
            data[lead_offsets[mask] + offset] = byte
    return split_words(RaggedArray(data, encoded.bounds), _ALPHANUMERIC)


def shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash every ``width`` consecutive words. A shorter, non-empty text produces one shingle."""
    num_words = len(word_hashes.values)
    padded = np.concatenate([word_hashes.values, np.zeros(width, np.uint64)])
    hashes = word_hashes.values.copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + num_words]

    starts = word_hashes.bounds[:-1]
    sizes = word_hashes.sizes
    short_rows = np.flatnonzero((sizes > 0) & (sizes < width))
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for offset in range(width):
        short_hashes = short_hashes * _HASH_MULTIPLIER + padded[
            starts[short_rows] + offset
        ] * (offset < sizes[short_rows])
    hashes[starts[short_rows]] = short_hashes

    counts = np.maximum(sizes - width + 1, sizes > 0)
    return RaggedArray(
        splitmix64(hashes[concat_ranges(starts, counts)]), prefix_sums(counts)
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. ``data`` needs seven bytes of trailing padding."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER

    long_ranges = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_block_counts)
    offsets = 8 * concat_ranges(np.ones_like(extra_block_counts), extra_block_counts)
    blocks = uint64_view[starts[range_ids] + offsets]
    blocks &= _BYTE_MASKS.take(lengths[range_ids] - offsets, mode="clip")
    np.add.at(
        hashes,
        range_ids,
        splitmix64(blocks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
    )
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the prefix sums, starting with 0 and ending with the total."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every i."""
    offsets = prefix_sums(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
