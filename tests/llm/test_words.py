"""Tests for word and n-gram hashing against plain whitespace tokenization."""

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlapse.llm.arrays import iter_slices_by_size
from orderlapse.llm.words import (
    WHITESPACE_TRANSLATION,
    count_words,
    hash_ngrams,
    hash_words,
)

PIECES = [
    b" ",
    b"\n",
    b"\x0b",
    b"a",
    b"A",
    b"b",
    b"\0",
    "É".encode(),
    "é".encode(),
    b"12345678",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=30).map(b"".join), max_size=6
)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes = hash_ngrams(
        hash_words(texts, WHITESPACE_TRANSLATION), width, keep_short=True
    )
    pairs = set()
    for n, tokens in enumerate(text.lower().split() for text in texts):
        starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        ngrams = (tuple(tokens[i : i + width]) for i in starts)
        pairs.update(zip(ngrams, hashes.of(n), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_count_words_matches_split(texts):
    assert count_words(texts).tolist() == [len(text.split()) for text in texts]


def test_slices_cover_all_items_and_isolate_oversized_items():
    assert list(iter_slices_by_size([3, 3, 9, 1, 0], 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(iter_slices_by_size([], 6)) == []
