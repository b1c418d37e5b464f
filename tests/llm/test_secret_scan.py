"""Secret scanning tests. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from quotemart.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from tests.llm.corpus import make_documents_df

SECRET_ASSIGNMENT_REGEX = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (re.compile(SECRET_ASSIGNMENT_REGEX, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
NON_RANDOM_TOKENS = [
    "internationalisations",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/doc/packages",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "release-candidate-2026-06-28",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "0000000000000000000000000000000a",
    "12345678901234567890123",
]


def compute_expected_spans(text: str) -> list[str]:
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def compute_expected_p_value(token: str, char_classes: tuple[str, ...]) -> float:
    alphabet, n = "".join(char_classes), len(token)
    k = len(alphabet)
    class_probs = [len(chars) / len(alphabet) for chars in char_classes]
    class_ids = [
        next(i for i, chars in enumerate(char_classes) if symbol in chars)
        for symbol in token
    ]

    def chi_square_z_score(counts: list[int], probs: list[float]) -> float:
        chi_square = sum(
            (count - n * p) ** 2 / (n * p) for count, p in zip(counts, probs)
        )
        variance = 2 / 9 / (len(counts) - 1)
        return max(
            ((chi_square / (len(counts) - 1)) ** (1 / 3) - 1 + variance)
            / variance**0.5,
            0,
        )

    sum_p2, sum_p3 = (sum(p**power for p in class_probs) for power in (2, 3))
    runs_deviation = sum(a != b for a, b in pairwise(class_ids)) - (n - 1) * (
        1 - sum_p2
    )
    centred = [alphabet.index(symbol) - (k - 1) / 2 for symbol in token]
    statistic = (
        chi_square_z_score([token.count(symbol) for symbol in alphabet], [1 / k] * k)
        ** 2
        + chi_square_z_score(
            [class_ids.count(i) for i in range(len(char_classes))], class_probs
        )
        ** 2
        + runs_deviation**2
        / ((n - 1) * sum_p2 * (1 - sum_p2) + 2 * (n - 2) * (sum_p3 - sum_p2**2))
        + (sum(a * b for a, b in pairwise(centred)) * 12 / (k * k - 1)) ** 2 / (n - 1)
    )
    return math.exp(-statistic / 2) * (1 + statistic / 2)


def generate_random_keys(rng: random.Random, keys_per_encoding: int) -> list[str]:
    alphabets = [
        "".join(char_classes) for char_classes in ENCODINGS.values()
    ] * keys_per_encoding
    return [
        "".join(rng.choices(alphabet, k=rng.choice([24, 40, 90])))
        for alphabet in alphabets
    ]


def test_randomness_p_value_matches_reference_implementation(spark):
    token = col("text")
    docs_df = make_documents_df(
        spark,
        [*generate_random_keys(random.Random(4), 4), *NON_RANDOM_TOKENS, "a+b_c", "7"],
    )
    result_df = docs_df.select(
        "text", infer_encoding(token)["name"], randomness_p_value(token)
    )
    for text, encoding, p_value in result_df.collect():
        if text in ("a+b_c", "7"):
            assert p_value is None
        else:
            assert p_value == pytest.approx(
                compute_expected_p_value(text, ENCODINGS[encoding]), rel=1e-6
            )
