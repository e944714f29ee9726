"""Tests for FM-index search against a linear scan, and for removal of contaminated spans."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.arrays import lengths_to_offsets
from chartlake.llm.decontamination import find_contamination
from chartlake.llm.fm_index import FMIndex, build_suffix_array
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df

SYMBOLS = st.integers(1, 3)
PATTERNS = st.lists(st.lists(SYMBOLS, min_size=1, max_size=6), min_size=1)


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=200), PATTERNS)
def test_fm_index_locates_all_occurrences(text, patterns):
    text = [1, 2, 3, *text * 2]
    index = FMIndex(np.array(text))
    lengths = np.array([len(pattern) for pattern in patterns])
    rows, counts = index.search(
        np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
    )
    for pattern, row, count in zip(patterns, rows, counts, strict=True):
        expected = [
            pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("text", [[0], [1] * 700 + [0], [1, 70_000, 2] * 200 + [0]])
def test_suffix_array_is_sorted_for_repetitive_text(text):
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert build_suffix_array(np.array(text)).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1}, {"block_bytes": 12}])
def test_merges_and_removes_overlapping_matches(spark, sizes):
    items = [(2, "a b c d"), (10, "c, d: é"), (3, "Solo"), (4, "x y z")]
    benchmark = make_df(spark, items, "benchmark")
    cases = [
        ("Ñu (A b-c d é) ok", 5, ["10", "2"], 1, "Ñu () ok"),
        ("b c d solo, then solo", 5, ["2", "3"], 2, ", then "),
        ("a b", 0, [], 0, "a b"),
        ("c d x y", 0, [], 0, "c d x y"),
        ("z solos", 0, [], 0, "z solos"),
        ("x y z", 3, ["4"], 1, ""),
        ("x y z", 3, ["4"], 1, ""),
        (None, 0, [], 0, None),
    ]
    documents = make_df(
        spark, [(case[0], 0) for case in cases], "text string, Spans int"
    ).coalesce(1)
    result = find_contamination(documents, benchmark, window=3, **sizes)
    assert_same_rows(
        result.selectExpr("text", "n_hit", "items", "size(spans)", "clean_text"), cases
    )
