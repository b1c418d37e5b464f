"""Helpers for building test documents. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quotemart.sources.inputs import literal_rows

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
_STOP_WORDS = ("a", "of", "the", "to")


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))
        )
        for _ in range(count)
    ]


def sentences(rng: random.Random, count: int, length: int = 8) -> list[str]:
    return [" ".join(words(rng, length)).capitalize() + "." for _ in range(count)]


def prose(rng: random.Random, sentence_count: int) -> str:
    return " ".join(sentences(rng, sentence_count))


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split()
    for _ in range(edit_count):
        pos = rng.randrange(len(tokens) + 1)
        n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        tokens[pos : pos + n_removed] = words(rng, n_added)
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, in three partitions."""
    return literal_rows(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)
