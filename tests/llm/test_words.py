"""Tests for vectorised tokenisation against a regex reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.batches import iter_chunks
from chartlake.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(st.text("aAbé\0,9 \n\t\u00a0", max_size=40), max_size=6)


def assert_hashes_match_words(actual, tokenised_texts):
    assert actual.counts.tolist() == [len(words) for words in tokenised_texts]
    words = [word for text in tokenised_texts for word in text]
    pairs = set(zip(words, actual.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len(set(actual.hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    assert_hashes_match_words(split_words(encoded), [words_of(text) for text in texts])
    assert_hashes_match_words(
        split_words(encoded, separators=NOT_ALPHANUMERIC),
        [words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for text in texts],
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    texts = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + EDGE_CASE_TEXTS[1:]
    assert_hashes_match_words(
        split_words([t.encode() for t in texts]), list(map(words_of, texts))
    )


def test_windows_respect_text_boundaries_and_word_order():
    start_indices, hashes = split_words([b"a b a", b"b", b"", b"a b"]).windows(2)
    assert start_indices.tolist() == [0, 1, 4]
    assert hashes[0] == hashes[2] != hashes[1]


def test_chunking_never_splits_a_text():
    texts = [b"aa", b"bb", b"c" * 9, b"", b"", b""]
    assert list(iter_chunks(texts, 4, 2)) == [
        texts[:2],
        texts[2:3],
        texts[3:5],
        texts[5:],
    ]
