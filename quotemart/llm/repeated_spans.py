"""Passage-level deduplication across the corpus, using a sliding window of sentences.

Every span of consecutive sentences is hashed. A map-side aggregate finds the first document for
each repeated span, a join gives every other document its previously seen spans, and only those
documents are rewritten. A span that occurs in a third of all documents is a single row in the
aggregate, and a skewed join key that adaptive query execution splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, when

from quotemart.llm.frames import document_id, unique_column_name
from quotemart.llm.words import (
    PRESERVE_CASE,
    RaggedArray,
    map_chunks,
    split_batches,
    splitmix64,
    concat_ranges,
    prefix_sums,
    split_words,
    encode_utf8,
)
from quotemart.operators.frames import join_aggregate

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))


@dataclass(frozen=True)
class SpanConfig:
    """Settings that define a repeated passage.

    A span is ``sentences`` consecutive sentences, or fewer if they total at least
    ``long_span_words`` words. Every range of sentences covered by repeated spans is removed; raise
    ``min_removed_words`` to keep the shorter ranges.
    """

    sentences: int = 3
    long_span_words: int = 30
    min_removed_words: int = 1


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from ``text`` any span already seen under a lower id or earlier in the same text.

    A sentence ends at a line feed, or at a word ending in ``.``, ``!`` or ``?``, optionally
    followed by a closing quote or bracket. Spans are compared word for word, ignoring the ASCII
    whitespace between words. The remaining text is unchanged. Adds ``removed_sentences`` and
    ``removed_words``, replacing any input columns with those names.

    Every row is returned: a null text stays null, and a fully duplicated text becomes empty. Long
    texts are never truncated. Rows that share an id are not deduplicated against each other, and
    null ids sort last. Empty input gives an empty result.
    """
    if rule.sentences < 1:
        raise ValueError("a span needs at least one sentence")
    texts = docs.select(document_id().alias("doc_id"), "text")
    # Spans are rehashed for each side of the join, which is cheaper than persisting them.
    spans = texts.mapInArrow(
        partial(_emit_span_batches, rule), "span long, check int, doc_id long"
    )
    repeated_spans = (
        spans.groupBy("span", "check")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("uses"))
        .where("uses > 1")
    )
    id_col, seen_col, result_col = (
        unique_column_name(docs, name) for name in ("owner", "known", "result")
    )
    earlier_span = when(col("first") < col("doc_id"), col("span"))
    affected_docs = (
        join_aggregate(spans, repeated_spans, ["span", "check"])
        .groupBy(col("doc_id").alias(id_col))
        .agg(collect_set(earlier_span).alias(seen_col))
    )

    @arrow_udf("text string, removed_sentences long, removed_words long")
    def deduplicate_text(text: pa.Array, earlier: pa.Array) -> pa.Array:
        return map_chunks(partial(_remove_duplicate_sentences, rule), text, earlier)

    count_cols = ("removed_sentences", "removed_words")
    return (
        docs.join(affected_docs, document_id() == col(id_col), "left")
        .withColumn(
            result_col,
            deduplicate_text(when(col(id_col).isNotNull(), col("text")), seen_col),
        )
        .withColumn("text", coalesce(col(result_col)["text"], "text"))
        .withColumns({name: col(result_col)[name] for name in count_cols})
        .drop(id_col, seen_col, result_col)
    )


class _Sentences(NamedTuple):
    """Per-sentence arrays for a batch: source row, hash, word and byte offsets, line-end flag."""

    rows: np.ndarray
    hashes: np.ndarray
    word_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ends_line: np.ndarray


class _Spans(NamedTuple):
    """Spans of consecutive sentences, each identified by a 96-bit hash stored in two parts."""

    firsts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray


def _split_sentences(encoded: RaggedArray) -> _Sentences:
    words = split_words(encoded, PRESERVE_CASE)
    last_byte = words.data[words.ends - 1]
    ends_sentence = _IS_SENTENCE_TERMINATOR[last_byte]
    ends_sentence |= (
        _IS_CLOSING_PUNCTUATION[last_byte]
        & _IS_SENTENCE_TERMINATOR[words.data[words.ends - 2]]
    )
    begins_line = np.zeros(len(words.starts) + 1, bool)
    begins_line[
        np.searchsorted(words.starts, np.flatnonzero(encoded.values == ord("\n")))
    ] = True
    bounds = np.append(0, np.flatnonzero(ends_sentence | begins_line[1:]) + 1)

    sentences = RaggedArray(words.hashes().values, bounds)
    positions = concat_ranges(np.zeros_like(sentences.sizes), sentences.sizes).view(
        np.uint64
    )
    return _Sentences(
        rows=np.searchsorted(words.bounds, bounds[:-1], side="right") - 1,
        hashes=sentences.totals(splitmix64(sentences.values + positions)),
        word_bounds=bounds,
        starts=words.starts[bounds[:-1]],
        ends=words.ends[bounds[1:] - 1],
        ends_line=begins_line[bounds[1:]],
    )


def _build_sliding_spans(sentences: _Sentences, rule: SpanConfig) -> _Spans:
    """Return all spans, ordered by length and then by position in the text."""
    spans_by_length = []
    hashes = checks = np.zeros(len(sentences.rows), np.uint64)
    for length in range(1, rule.sentences + 1):
        last_hashes = sentences.hashes[length - 1 :]
        count = len(last_hashes)
        hashes = splitmix64(hashes[:count] + last_hashes)
        checks = splitmix64(checks[:count] ^ splitmix64(last_hashes))
        is_span = sentences.rows[:count] == sentences.rows[length - 1 :]
        if length < rule.sentences:
            word_counts = sentences.word_bounds[length:] - sentences.word_bounds[:count]
            is_span &= word_counts >= rule.long_span_words
        first_idx = np.flatnonzero(is_span)
        spans_by_length.append(
            (
                first_idx,
                np.full(len(first_idx), length),
                hashes[first_idx],
                checks[first_idx],
            )
        )
    return _Spans(*map(np.concatenate, zip(*spans_by_length)))


def _emit_span_batches(
    rule: SpanConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sentences = _split_sentences(encode_utf8(batch["text"]))
        spans = _build_sliding_spans(sentences, rule)
        columns = {
            "span": spans.hashes.view(np.int64),
            "check": spans.checks.astype(np.uint32).view(np.int32),
            "doc_id": batch["doc_id"].to_numpy()[sentences.rows[spans.firsts]],
        }
        yield pa.record_batch(columns)


def _remove_duplicate_sentences(
    rule: SpanConfig, texts: pa.Array, earlier: pa.Array
) -> pa.StructArray:
    encoded = encode_utf8(texts)
    sentences = _split_sentences(encoded)
    spans = _build_sliding_spans(sentences, rule)
    first_idx, last_idx = _find_duplicate_ranges(
        sentences, spans, RaggedArray.from_arrow(earlier)
    )
    word_counts = sentences.word_bounds[last_idx + 1] - sentences.word_bounds[first_idx]
    should_remove = word_counts >= rule.min_removed_words
    first_idx = first_idx[should_remove]
    last_idx = last_idx[should_remove]
    word_counts = word_counts[should_remove]
    rows = sentences.rows[first_idx]

    # Remove each range's trailing whitespace, or its leading whitespace to preserve a line break.
    follows_text = (first_idx > 0) & (sentences.rows[first_idx - 1] == rows)
    trim_leading = follows_text & sentences.ends_line[last_idx]
    next_starts = np.append(sentences.starts, len(encoded.values))[last_idx + 1]
    next_starts = np.minimum(next_starts, encoded.bounds[rows + 1] - 1)
    starts = np.where(
        trim_leading, sentences.ends[first_idx - 1], sentences.starts[first_idx]
    )
    ends = np.where(trim_leading, sentences.ends[last_idx], next_starts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    keep_mask = np.ones(len(encoded.values), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    keep_mask[encoded.bounds[1:] - 1] = False
    offsets = prefix_sums(encoded.sizes - 1 - sum_per_text(ends - starts)).astype(
        np.int32
    )
    buffers = map(pa.py_buffer, (offsets, encoded.values[keep_mask]))
    deduplicated = pc.if_else(
        texts.is_valid(), pa.StringArray.from_buffers(len(texts), *buffers), None
    )
    columns = [
        deduplicated,
        sum_per_text(last_idx - first_idx + 1),
        sum_per_text(word_counts),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "removed_sentences", "removed_words"]
    )


def _find_duplicate_ranges(
    sentences: _Sentences, spans: _Spans, earlier: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last sentence index of each range covered by previously seen spans."""
    row_span_keys = pd.Index(spans.hashes.view(np.int64) ^ sentences.rows[spans.firsts])
    is_duplicate = row_span_keys.duplicated() | row_span_keys.isin(
        earlier.values ^ earlier.rows()
    )
    covered = np.zeros(len(sentences.rows), bool)
    covered[concat_ranges(spans.firsts[is_duplicate], spans.lengths[is_duplicate])] = (
        True
    )
    continues_range = np.zeros(len(covered) + 1, bool)
    continues_range[1:-1] = (
        covered[:-1] & covered[1:] & (sentences.rows[:-1] == sentences.rows[1:])
    )
    return np.flatnonzero(covered & ~continues_range[:-1]), np.flatnonzero(
        covered & ~continues_range[1:]
    )
