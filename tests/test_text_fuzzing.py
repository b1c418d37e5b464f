"""Fuzz tests that compare the strict parsers with Python's on thousands of mutated strings."""

import json
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

import pytest
from pyspark.sql.functions import col, map_keys

from quotemart.functions.json_text import parse_object, protect_numbers
from quotemart.functions.parsing import COUNT_PARSER, DATE_PARSER, MONEY_PARSER
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples


def generate_mutated_texts(
    seeds: list[str], alphabet: str, count: int = 4_000
) -> list[str]:
    """Mutate seed strings with up to three insertions, replacements, deletions or truncations."""
    rng = random.Random(0)
    texts = set()
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            delete_count = rng.choice((0, 0, 1, 1, 1, len(text)))
            text = (
                text[:position]
                + rng.choice(("", *alphabet))
                + text[position + delete_count :]
            )
        texts.add(text)
    return sorted(texts)


def read_money(text: str) -> Decimal:
    if set(text.strip(" ")) - set("0123456789+-.eE"):
        raise ValueError(text)
    with localcontext(prec=28, rounding=ROUND_HALF_UP):
        return Decimal(text).quantize(Decimal("1e-9"))


def read_count(text: str) -> int:
    if set(text.strip(" ")) - set("0123456789+-") or not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


def read_date(text: str) -> date:
    if date.fromisoformat(text).isoformat() != text:
        raise ValueError(text)
    return date.fromisoformat(text)


def read_keys(text: str) -> list[str]:
    members = json.loads(text, object_pairs_hook=tuple, parse_constant=int)
    if not isinstance(members, tuple):
        raise ValueError(text)
    return [key for key, _ in members]


def parse_with_python(parse, texts: list[str]) -> list[tuple]:
    def try_parse(text: str):
        try:
            return parse(text)
        except (ValueError, InvalidOperation):
            return None

    return [(text, try_parse(text)) for text in texts]


@pytest.mark.parametrize(
    ("kind", "read", "seeds"),
    [
        (
            MONEY_PARSER,
            read_money,
            ["23.4500", "-0.0000000005", "99.9e17", " 1e-9 ", "0"],
        ),
        (
            COUNT_PARSER,
            read_count,
            ["23900", "-9223372036854775808", "9223372036854775807"],
        ),
        (
            DATE_PARSER,
            read_date,
            ["2024-02-29", "2026-10-31", "1582-10-10", "0001-01-01"],
        ),
    ],
)
def test_parsers_match_python_reference(spark, kind, read, seeds):
    texts = generate_mutated_texts(seeds, "001589+-.eE \t,٣")
    df = literal_rows(spark, [[text] for text in texts], "text string")
    parsed_df = df.withColumn("value", kind.parse("text"))
    expected = parse_with_python(read, texts)
    assert to_sorted_tuples(parsed_df) == expected
    assert all(
        value is not None
        for text, value in expected
        if re.fullmatch(kind.everyday, text)
    )


def test_parses_exactly_the_well_formed_json_objects(spark):
    seeds = [
        '{"a": {"b": [1, -2.5e3, "x\\n"], "c": null}, "d": true}',
        '{"a":1,"a":""}',
        " {} ",
    ]
    texts = generate_mutated_texts(seeds, "{}[]\",:'\\/ \t\x00\x0c01.eN-é")
    df = literal_rows(spark, [[text] for text in texts], "text string")
    keys_df = df.withColumn(
        "keys", map_keys(parse_object(protect_numbers(col("text"))))
    )
    assert to_sorted_tuples(keys_df) == parse_with_python(read_keys, texts)
