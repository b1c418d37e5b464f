import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemart.llm.words import (
    LOWER_ASCII,
    iter_chunk_slices,
    split_normalised_words,
    shingles,
    split_words,
    encode_utf8,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé\0 \t\n\x0b\x1c\xa0𝔸", max_size=40), max_size=6
)


def ragged_to_lists(ragged) -> list[list[int]]:
    return [
        ragged.values[start:end].tolist()
        for start, end in zip(ragged.bounds, ragged.bounds[1:])
    ]


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    hashes_per_text = ragged_to_lists(
        shingles(split_words(encode_utf8(array), LOWER_ASCII).hashes(), width)
    )
    pairs = set()
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        words = re.findall(r"[^ \t-\r]+", (text or "").replace("A", "a"))
        starts = range(max(len(words) - width + 1, bool(words)))
        pairs.update(
            zip((tuple(words[i : i + width]) for i in starts), hashes, strict=True)
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({h for _, h in pairs})
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert (
        len(set(split_normalised_words(pa.array(variants)).hashes().values.tolist()))
        == 100
    )


def test_normalised_words_ignore_case_and_punctuation():
    texts = ["große école, n'est-ce pas?", "“GROSSE\xa0ÉCOLE” — N’EST CE PAS"]
    first, second = ragged_to_lists(split_normalised_words(pa.array(texts)).hashes())
    assert first == second and len(first) == 6


def test_chunk_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(["a" * 2_000_000, None, *["b" * 1000] * 3000])
    chunks = list(iter_chunk_slices(texts))
    assert [row for chunk in chunks for row in range(len(texts))[chunk]] == list(
        range(len(texts))
    )
    assert max(chunk.stop - chunk.start for chunk in chunks) < 600
