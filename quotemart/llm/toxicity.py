"""Toxicity classification by positive-unlabelled (PU) learning, with no negative examples.

A cue is a word or word prefix, so one stem can match all its inflections. Cues shared by confirmed
toxic examples are counted across the corpus, and those concentrated in toxic text become features
for a ``positive_unlabelled`` classifier. Texts are deduplicated for training so that duplicates
cannot make their words appear benign. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, explode, xxhash64

from quotemart.llm.frames import (
    IdSet,
    sample_by_hash,
    document_id,
    deduplicate_labels,
    unique_column_name,
)
from quotemart.llm.positive_unlabelled import fit_classifier, scores
from quotemart.llm.words import (
    RaggedArray,
    map_chunks,
    hash_ranges,
    split_batches,
    split_normalised_words,
    concat_ranges,
    prefix_sums,
)
from quotemart.sources.scratch import materialize, materialize_keys

TOXICITY_THRESHOLD = 0.5
STEM_BYTES = range(3, 9)
# A cue produces one feature per (min occurrences, min occurrences per word) threshold it meets.
# A single slur can be enough, while a word that also has a benign use must occur more often.
INTENSITY_THRESHOLDS = ((1, 0), (2, 0), (1, 1 / 128), (2, 1 / 512), (2, 1 / 128))


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and cue selection criteria.

    A cue must appear in at least ``min_examples`` distinct confirmed texts, and toxic text must
    account for at least an estimated ``min_toxic_share`` of its occurrences in the corpus. All
    qualifying cues are kept. Candidates are evaluated in batches of ``portion_cues``, with one
    corpus scan per batch.
    """

    max_confirmed: int = 20_000
    max_unlabelled: int = 100_000
    portion_cues: int = 1 << 20
    min_examples: int = 3
    min_toxic_share: float = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes and model weights: one weight per (cue, intensity), followed by the intercept."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(scores(_extract_features(texts, self.cues), self.weights))


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model with the ``doc_id`` values in ``confirmed_df`` as positives, ``docs`` unlabelled.

    Texts are deduplicated, and ``prior`` is the fraction of distinct texts that are toxic. The risk
    is minimised on samples limited by ``config`` and drawn by hashing each text's smallest id. Rows
    without an id are identified by their text, and null text is treated as empty. If there are no
    confirmed documents or the prior is 0, the model scores everything 0.
    """
    return _fit(_DistinctTexts(docs), confirmed_df, prior, config)


def fit_toxicity_from_labels(
    docs: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model from a random sample labelled 0 or 1 in ``toxic``. Null labels are ignored.

    Positive labels are the confirmed examples. Negative labels are used only to estimate the prior:
    the fraction of distinct labelled texts with at least one copy labelled 1.
    """
    corpus = _DistinctTexts(docs)
    deduped_labels_df = deduplicate_labels(labels_df, "toxic")
    text_labels_df = (
        corpus.keys.join(deduped_labels_df, "doc_id")
        .groupBy("digest")
        .agg(F.max("label").alias("label"))
    )
    prior = text_labels_df.agg(avg("label")).first()[0] or 0.0
    return _fit(corpus, deduped_labels_df.where("label = 1"), prior, config)


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as ``output_col``, overwriting any existing column.

    The score depends only on the full text, so identical texts get the same score. Null text is
    scored as empty, and empty input returns an empty result.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(model.score, texts)

    return docs.withColumn(output_col, score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        with_toxicity_score(docs, model, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )


class _DistinctTexts:
    """Deduplicates a corpus by text, shuffling only ids and digests.

    ``keys`` holds each row's ``doc_id`` and ``digest``; ``firsts`` holds each digest's smallest id.
    """

    def __init__(self, docs: DataFrame):
        self._rows = docs.select(document_id().alias("doc_id"), "text").fillna(
            {"text": ""}
        )
        self.keys = materialize_keys(self._rows.select("doc_id", _digest()), "digests")
        min_ids_df = self.keys.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        self.firsts = materialize_keys(min_ids_df, "firsts")

    def every(self) -> DataFrame:
        """Return each distinct text once, selecting by id alone unless the id is duplicated."""
        duplicate_ids_df = self.keys.groupBy("doc_id").count().where("count > 1")
        unique_df, ambiguous_df = (
            self.firsts.join(duplicate_ids_df, "doc_id", how)
            for how in ("anti", "semi")
        )
        texts_df = (
            IdSet(unique_df.select("doc_id"))
            .pick_from(self._rows, col("doc_id"))
            .select("text")
        )
        if ambiguous_df.isEmpty():
            return texts_df
        return texts_df.union(self.among(ambiguous_df).select("text").distinct())

    def among(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows for a subset of ``firsts``. Duplicate (id, text) rows are retained."""
        return self._rows.select("*", _digest()).join(
            keys_df, ["doc_id", "digest"], "left_semi"
        )


def _digest() -> Column:
    return xxhash64("text").alias("digest")


def _fit(
    corpus: _DistinctTexts,
    confirmed_df: DataFrame,
    prior: float,
    config: TrainingConfig,
) -> ToxicityModel:
    def sample_texts(keys_df: DataFrame, max_rows: int) -> DataFrame:
        return corpus.among(broadcast(sample_by_hash(keys_df, "doc_id", max_rows)))

    confirmed_keys_df = corpus.keys.join(
        confirmed_df.select("doc_id"), "doc_id", "left_semi"
    )
    toxic_df = corpus.firsts.join(
        confirmed_keys_df.select("digest").distinct(), "digest", "left_semi"
    )
    toxic_df = materialize(
        sample_texts(toxic_df, config.max_confirmed).distinct(), "confirmed"
    )
    if prior <= 0 or toxic_df.isEmpty():
        return ToxicityModel(np.empty(0, np.uint64), np.array([-np.inf]))

    cues = _select_candidate_cues(toxic_df, corpus.every(), prior, config)
    unlabelled_df = sample_texts(corpus.firsts, config.max_unlabelled)
    samples = [_collect_features(df, cues) for df in (toxic_df, unlabelled_df)]
    feature_mask = _select_discriminative_features(*samples, len(cues), prior)
    samples = [examples.where(feature_mask[examples.values]) for examples in samples]
    weights = fit_classifier(*samples, len(feature_mask), prior)
    cue_weights = weights[:-1].reshape(-1, len(INTENSITY_THRESHOLDS))
    has_weight = cue_weights.any(axis=1)
    return ToxicityModel(
        cues[has_weight], np.append(cue_weights[has_weight], weights[-1])
    )


def _select_candidate_cues(
    toxic_df: DataFrame, corpus_df: DataFrame, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Return the cues concentrated in toxic text, by descending frequency in confirmed texts."""

    @arrow_udf("array<long>")
    def extract_cues(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: _expand_word_ids(*_build_vocabulary(chunk))
            .distinct()
            .to_arrow(),
            texts,
        )

    doc_freqs = (
        toxic_df.select(explode(extract_cues("text")).alias("cue"))
        .groupBy("cue")
        .count()
    )
    doc_freqs = doc_freqs.where(col("count") >= config.min_examples).toArrow()
    doc_freqs = doc_freqs.sort_by([("count", "descending"), ("cue", "ascending")])
    candidates = doc_freqs["cue"].to_numpy().view(np.uint64)
    is_selected = np.zeros(len(candidates), bool)
    for start in range(0, len(candidates), config.portion_cues):
        batch = slice(start, start + config.portion_cues)
        toxic_freqs, corpus_freqs = (
            _compute_cue_frequencies(df, candidates[batch])
            for df in (toxic_df, corpus_df)
        )
        is_selected[batch] = (
            prior * toxic_freqs >= config.min_toxic_share * corpus_freqs
        )
    return candidates[is_selected]


def _compute_cue_frequencies(texts_df: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Return each cue's occurrence count as a fraction of the total word count."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total word count.
        cue_index = pd.Index(cues)
        counts = np.zeros(len(cues) + 1, np.int64)
        for batch in split_batches(batches):
            word_ids, cues_by_word = _build_vocabulary(batch["text"])
            matches = cues_by_word.positions_in(cue_index)
            np.add.at(
                counts,
                matches.values,
                np.repeat(np.bincount(word_ids.values), matches.sizes),
            )
            counts[-1] += len(word_ids.values)
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_cues, "number long, uses long"
    )
    cue_ids, totals = partial_counts_df.groupBy("number").sum("uses").toArrow().columns
    counts = np.bincount(cue_ids.to_numpy(), totals.to_numpy(), len(cues) + 1)
    return counts[:-1] / max(counts[-1], 1)


def _select_discriminative_features(
    toxic: RaggedArray, unlabelled: RaggedArray, num_cues: int, prior: float
) -> np.ndarray:
    """Return a mask selecting each cue's lowest intensity and its discriminative higher ones.

    A higher intensity is selected if texts that contain the cue but fall below that intensity are
    mostly non-toxic. A cue with no benign use thus gets full weight regardless of text length.
    """

    def count_below_threshold(examples: RaggedArray) -> np.ndarray:
        feature_counts = np.bincount(
            examples.values, minlength=num_cues * len(INTENSITY_THRESHOLDS)
        )
        return (
            np.repeat(
                feature_counts[:: len(INTENSITY_THRESHOLDS)], len(INTENSITY_THRESHOLDS)
            )
            - feature_counts
        )

    toxic_below_rate = prior * (count_below_threshold(toxic) + 1) / len(toxic.sizes)
    feature_mask = 2 * toxic_below_rate < count_below_threshold(unlabelled) / len(
        unlabelled.sizes
    )
    feature_mask[:: len(INTENSITY_THRESHOLDS)] = True
    return feature_mask


def _collect_features(sample_df: DataFrame, cues: np.ndarray) -> RaggedArray:
    @arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: _extract_features(chunk, cues).to_arrow(), texts
        )

    features_df = sample_df.select("digest", featurize("text").alias("features"))
    examples = (
        features_df.groupBy("digest").agg(F.max("features").alias("features")).toArrow()
    )
    return RaggedArray.from_arrow(examples.sort_by("digest")["features"])


def _extract_features(texts: pa.Array, cues: np.ndarray) -> RaggedArray:
    """Return each text's feature ids, one per (cue, intensity threshold) pair that it meets."""
    word_ids, cues_by_word = _build_vocabulary(texts)
    matches = _expand_word_ids(word_ids, cues_by_word.positions_in(pd.Index(cues)))
    keys, counts = np.unique(
        matches.rows() * len(cues) + matches.values, return_counts=True
    )
    rows, cue_ids = np.divmod(keys, len(cues))
    min_counts, min_rates = np.transpose(INTENSITY_THRESHOLDS)
    required_counts = np.maximum(min_counts, np.outer(word_ids.sizes[rows], min_rates))
    key_indices, intensities = np.nonzero(counts[:, None] >= required_counts)
    features = (cue_ids[key_indices] * len(INTENSITY_THRESHOLDS) + intensities).astype(
        np.int32
    )
    return RaggedArray(
        features, np.searchsorted(rows[key_indices], np.arange(len(texts) + 1))
    )


def _build_vocabulary(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the word ids of each text and the cue hashes of each word id."""
    words = split_normalised_words(texts)
    word_ids, vocabulary = pd.factorize(words.hashes().values)
    occurrence_idx = np.empty(len(vocabulary), np.intp)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_idx]
    lengths = words.ends[occurrence_idx] - words.starts[occurrence_idx]

    # Each word's last cue is the whole word plus its trailing space.
    counts = np.clip(lengths - STEM_BYTES.start + 1, 0, len(STEM_BYTES)) + 1
    bounds = prefix_sums(counts)
    widths = concat_ranges(np.full_like(counts, STEM_BYTES.start), counts)
    widths[bounds[1:] - 1] = lengths + 1
    starts = np.repeat(starts, counts)
    hashes = hash_ranges(words.data, starts, starts + widths)
    return RaggedArray(word_ids, words.bounds), RaggedArray(hashes, bounds)


def _expand_word_ids(word_ids: RaggedArray, values_by_word: RaggedArray) -> RaggedArray:
    """Replace each word id in each text with that word's values from ``values_by_word``."""
    counts = values_by_word.sizes[word_ids.values]
    values = values_by_word.values[
        concat_ranges(values_by_word.bounds[word_ids.values], counts)
    ]
    return RaggedArray(values, prefix_sums(counts)[word_ids.bounds])
