"""Statistical randomness tests for tokens, implemented as native column expressions."""

from __future__ import annotations

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    cbrt,
    coalesce,
    exp,
    greatest,
    lit,
    octet_length,
    position,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

# The character classes of each encoding's alphabet, from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside another lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding whose alphabet covers the token, or null if there is none.

    Single-case encodings are only inferred for tokens that contain a digit. Otherwise every long
    word would be tested against an alphabet that nearly matches its own.
    """
    candidates = []
    for name, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        digit_lookahead = "(?=[^0-9]*+[0-9])" if len(classes) == 2 else ""
        encoding = struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit(len(classes)).alias("classes"),
            lit(len(classes[0])).alias("second_class"),
            lit(len(classes[0] + classes[1])).alias("third_class"),
            lit(len(alphabet)).alias("symbols"),
        )
        candidates.append(
            when(
                token.rlike(rf"^{digit_lookahead}[{re.escape(alphabet)}]++\z"), encoding
            )
        )
    return coalesce(*candidates)


def randomness_p_value(token: Column) -> Column:
    """Return the probability that a random token of the same length and encoding is as patterned.

    Sums the squares of four statistics, each approximately standard normal for a random token:
    symbol uniformity, character class uniformity, a runs test on character classes, and serial
    correlation. The result is null if the encoding is unknown or the token is shorter than two
    characters.
    """

    def combined_statistic(encoding: Column) -> Column:
        def class_terms(classes: Column) -> Column:
            return (
                _class_uniformity(classes, encoding) ** 2
                + _runs_z_score(classes, encoding) ** 2
            )

        def sum_of_squares(values: Column) -> Column:
            classes = transform(values, lambda value: _char_class(value, encoding))
            return (
                _symbol_uniformity(token, size(values), encoding) ** 2
                + _serial_correlation(values, encoding) ** 2
                + let(classes, class_terms)
            )

        values = transform(
            split(token, ""), lambda c: position(c, encoding["alphabet"]) - 1
        )
        return when(
            encoding.isNotNull() & (F.length(token) > 1), let(values, sum_of_squares)
        )

    # Upper tail of the chi-squared distribution with four degrees of freedom.
    return let(
        let(infer_encoding(token), combined_statistic),
        lambda x: exp(-x / 2) * (1 + x / 2),
    )


def _char_class(value: Column, encoding: Column) -> Column:
    return sum(
        (value >= encoding[field]).cast("int")
        for field in ("second_class", "third_class")
    )


def _class_probabilities(encoding: Column) -> list[Column]:
    second = encoding["second_class"]
    third = encoding["third_class"]
    symbols = encoding["symbols"]
    return [second / symbols, (third - second) / symbols, (symbols - third) / symbols]


def _symbol_uniformity(token: Column, length: Column, encoding: Column) -> Column:
    """Return the z-score of Pearson's chi-squared test over the alphabet's symbols."""
    squared_counts = transform(
        split(encoding["alphabet"], ""),
        lambda symbol: (length - octet_length(replace(token, symbol))) ** 2,
    )
    statistic = _array_sum(squared_counts) * encoding["symbols"] / length - length
    return _chi_squared_to_z_score(statistic, encoding["symbols"] - 1)


def _class_uniformity(classes: Column, encoding: Column) -> Column:
    """Return the z-score of Pearson's chi-squared test over digits, uppercase and lowercase.

    With so few categories, even a short token populates all of them.
    """

    def chi_squared_term(class_id: int, prob: Column) -> Column:
        expected = size(classes) * prob
        observed = size(classes) - size(array_remove(classes, class_id))
        return when(prob > 0, (observed - expected) ** 2 / expected).otherwise(0.0)

    terms = (
        chi_squared_term(class_id, prob)
        for class_id, prob in enumerate(_class_probabilities(encoding))
    )
    return _chi_squared_to_z_score(sum(terms), encoding["classes"] - 1)


def _runs_z_score(classes: Column, encoding: Column) -> Column:
    """Return the z-score of the number of same-class runs. Words and names have too few runs."""
    p_same_pair, p_same_triple = (
        sum(p**power for p in _class_probabilities(encoding)) for power in (2, 3)
    )
    num_pairs = size(classes) - 1
    transitions = _sum_adjacent_pairs(
        classes, lambda left, right: (left != right).cast("double")
    )
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return (transitions - num_pairs * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation(values: Column, encoding: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation, which is high for counting sequences."""
    mean = (encoding["symbols"] - 1) / 2
    variance = (encoding["symbols"] ** 2 - 1) / 12
    products = _sum_adjacent_pairs(
        values, lambda left, right: (left - mean) * (right - mean)
    )
    return products / variance / sqrt(size(values) - 1)


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score (Wilson-Hilferty), floored at 0."""
    variance = 2 / (9 * dof)
    return greatest((cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance), lit(0.0))


def _sum_adjacent_pairs(
    items: Column, pair_func: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = size(items) - 1
    return _array_sum(
        zip_with(F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), pair_func)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
