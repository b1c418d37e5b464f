import random
import re
from itertools import groupby

import pytest

from quotemart.llm.repeated_spans import SpanConfig, remove_repeated_spans
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples
from tests.llm.corpus import make_documents_df, prose, sentences

ANY_LENGTH_RULE = SpanConfig(sentences=2, min_removed_words=1)
CONSERVATIVE_RULES = [
    SpanConfig(min_removed_words=20),
    SpanConfig(sentences=1, min_removed_words=20),
]


def compute_expected_kept_words(texts: list[str], rule: SpanConfig) -> list[list[str]]:
    seen_spans, results = set(), []
    for text in texts:
        parts = re.split(r"\n|(?<=[.!?])\s|(?<=[.!?][\"')\]])\s", text)
        doc_sentences = [tuple(part.split()) for part in parts if part.split()]
        repeated_indices = set()
        for length in range(1, rule.sentences + 1):
            for i in range(len(doc_sentences) - length + 1):
                span = tuple(doc_sentences[i : i + length])
                if (
                    length == rule.sentences
                    or sum(map(len, span)) >= rule.long_span_words
                ):
                    repeated_indices.update(
                        range(i, i + length) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        results.append([])
        for is_repeated, indices in groupby(
            range(len(doc_sentences)), repeated_indices.__contains__
        ):
            words = [word for i in indices for word in doc_sentences[i]]
            if not is_repeated or len(words) < rule.min_removed_words:
                results[-1] += words
    return results


@pytest.mark.parametrize(
    "rule",
    [SpanConfig(), ANY_LENGTH_RULE, SpanConfig(sentences=1), *CONSERVATIVE_RULES],
)
def test_matches_sequential_reference_implementation(spark, rule):
    rng = random.Random(12)
    sentence_pool = [
        sentence
        for length in (1, 2, 9, 18, 35)
        for sentence in sentences(rng, 2, length)
    ]
    sentence_pool += ['He said "go!"', "no stop", ")"]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice([" ", " ", "\n", " \n\n"])
            for _ in range(count)
        )
        for count in rng.choices(range(25), k=300)
    ]
    actual = to_sorted_tuples(
        remove_repeated_spans(make_documents_df(spark, texts), rule)
    )
    for (_, text, _, removed), original, expected in zip(
        actual, texts, compute_expected_kept_words(texts, rule)
    ):
        assert text.split() == expected and removed == len(original.split()) - len(
            expected
        )
        assert removed or text == original


def test_preserves_line_breaks_and_remaining_text(spark):
    cases = {
        "A é. B.": "A é. B.",
        "One.  A  é.\nB. Two.": "One.  Two.",
        "Three. A é. B.\n\nFour": "Three.\n\nFour",
        "A é. B.\nFive ": "Five ",
        "Six. A é. B.": "Six.",
        "A é.\tB.\n": "",
    }
    result_df = remove_repeated_spans(make_documents_df(spark, cases), ANY_LENGTH_RULE)
    assert [text for _, text in to_sorted_tuples(result_df, "doc_id", "text")] == list(
        cases.values()
    )


def test_keeps_common_passage_only_in_first_document(spark):
    rng = random.Random(13)
    passage = prose(rng, 7)
    contexts = [(prose(rng, 3), prose(rng, 3)) for _ in range(500)]
    rows = [
        (n or None, f"{prefix} {passage} {suffix}")
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    docs_df = literal_rows(
        spark, [*rows, rows[1], (900, None)], "doc_id long, text string"
    )
    actual = to_sorted_tuples(remove_repeated_spans(docs_df))
    assert actual[:2] == [(*rows[1], 0, 0)] * 2
    assert actual[2:-2] == [(n, " ".join(contexts[n]), 7, 56) for n in range(2, 500)]
    assert actual[-2:] == [(900, None, 0, 0), (None, " ".join(contexts[0]), 7, 56)]


def test_removes_repeated_span_regardless_of_word_count(spark):
    texts = [
        "One. Read on. Sign up. Thank you.",
        "Two. Read on. Sign up. Thank you.",
        "Read on.",
    ]
    actual = to_sorted_tuples(remove_repeated_spans(make_documents_df(spark, texts)))
    assert actual == [(0, texts[0], 0, 0), (1, "Two.", 3, 6), (2, texts[2], 0, 0)]
