"""Document quality scoring with gradient-boosted trees over text statistics.

The features don't depend on a language or a word list. They are computed on the executors, both
for the bounded training sample and for scoring the corpus, which takes one scan and no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from quotemart.llm.boosting import BoostingConfig, TreeEnsemble, fit_boosted_trees
from quotemart.llm.frames import sample_by_hash, deduplicate_labels
from quotemart.llm.words import (
    LOWER_ASCII,
    RaggedArray,
    map_chunks,
    hash_ranges,
    shingles,
    split_words,
    encode_utf8,
)

BYTE_CLASSES = {
    "other": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop_or_comma": b".,;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()-",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


def compute_document_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute sizes and byte-class, word and repetition ratios. All are 0 for a null text."""
    encoded = encode_utf8(texts)
    words = split_words(encoded, LOWER_ASCII)
    hashes = words.hashes()
    text_sizes = encoded.sizes - 1
    word_lengths = words.ends - words.starts

    classes = np.frombuffer(
        encoded.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    bins = encoded.rows() * len(BYTE_CLASSES) + classes
    counts = np.bincount(bins, minlength=len(texts) * len(BYTE_CLASSES))
    class_counts = dict(
        zip(BYTE_CLASSES, counts.reshape(len(texts), len(BYTE_CLASSES)).T)
    )
    class_counts["space"] -= 1

    line_ends = np.flatnonzero(encoded.values == ord("\n"))
    line_starts = np.append(0, line_ends + 1)[:-1]
    lines = RaggedArray(
        hash_ranges(words.data, line_starts, line_ends),
        np.searchsorted(line_ends, encoded.bounds),
    ).where(line_ends > line_starts)

    repeats_previous = np.zeros(len(word_lengths) + 1, bool)
    repeats_previous[1:-1] = hashes.values[1:] == hashes.values[:-1]
    repeats_previous[hashes.bounds] = False

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return hashes.totals(values) / np.maximum(hashes.sizes, 1)

    def duplicate_ratio(items: RaggedArray) -> np.ndarray:
        return (items.sizes - items.distinct().sizes) / np.maximum(items.sizes, 1)

    last_bytes = words.data[words.ends - 1]
    return {
        **{
            f"{name}_bytes": count / np.maximum(text_sizes, 1)
            for name, count in class_counts.items()
        },
        "echoed_words": mean_per_word(repeats_previous[:-1]),
        "repeated_words": duplicate_ratio(hashes),
        "repeated_trigrams": duplicate_ratio(shingles(hashes, 3)),
        "repeated_lines": duplicate_ratio(lines),
        "words_begun_by_letter": mean_per_word(_IS_LETTER[words.data[words.starts]]),
        "words_ended_by_letter": mean_per_word(_IS_LETTER[last_bytes]),
        "words_ended_by_stop": mean_per_word(last_bytes == ord(".")),
        "short_words": mean_per_word(word_lengths <= 3),
        "long_words": mean_per_word(word_lengths >= 15),
        "word_length": mean_per_word(word_lengths),
        "words_per_line": hashes.sizes / np.maximum(lines.sizes, 1),
        "lines": lines.sizes,
        "words": hashes.sizes,
        "bytes": text_sizes,
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit boosted trees to the binary ``quality`` column of ``labels``, joined on ``doc_id``.

    Features for at most ``max_training_rows`` labelled documents, sampled by a hash of the id, are
    collected to the driver. Null labels, null ids and labels without a document are ignored.
    Duplicate ids count once, with their maximum label. With only one class the model is biased
    towards it, and with no rows it scores 0.5.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        def to_feature_lists(chunk: pa.Array) -> pa.Array:
            matrix = _build_feature_matrix(chunk)
            return RaggedArray(
                matrix.ravel(), np.arange(len(chunk) + 1) * matrix.shape[1]
            ).to_arrow()

        return map_chunks(to_feature_lists, texts)

    sample = sample_by_hash(
        deduplicate_labels(labels, "quality"), "doc_id", max_training_rows
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = _build_feature_matrix(pa.array([""])).shape[1]
    feature_matrix = RaggedArray.from_arrow(examples["statistics"]).values.reshape(
        -1, num_features
    )
    return fit_boosted_trees(feature_matrix, examples["label"].to_numpy(), config)


def with_quality_score(
    docs: DataFrame, model: TreeEnsemble, column: str = "quality"
) -> DataFrame:
    """Add the probability that a document is high quality, replacing any column of that name.

    The score depends only on the full text, so identical texts score the same. A null text is
    scored as an empty string, and empty input gives an empty result.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: pa.array(model.probabilities(_build_feature_matrix(chunk))),
            texts,
        )

    return docs.withColumn(column, score("text"))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_features(texts).values()))
