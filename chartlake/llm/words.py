"""Vectorized tokenization and word hashing that avoids creating a Python object per word.

Words and n-grams are compared by 64-bit hashes that are deterministic across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from chartlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Word separators: ASCII whitespace, or all ASCII bytes except lowercase letters and digits.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(
    b for b in range(128) if not (chr(b).islower() or chr(b).isdigit())
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    ``counts`` has one entry per text. The other arrays have one per word: its hash, text index, and
    start and exclusive end byte offsets in the texts concatenated with a one-byte separator.
    """

    counts: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a text."""
        n_windows = max(len(self.hashes) - width + 1, 0)
        window_hashes = self.hashes[:n_windows].copy()
        for offset in range(1, width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += self.hashes[offset : offset + n_windows]
        start_indices = np.flatnonzero(
            self.owners[:n_windows] == self.owners[width - 1 :]
        )
        return start_indices, window_hashes[start_indices]


class Vocabulary:
    """Maps distinct word hashes to zero-based integer codes using a hash table."""

    def __init__(self, hashes: np.ndarray):
        self.index = pd.Index(hashes)

    @classmethod
    def of(cls, hashes: np.ndarray) -> tuple["Vocabulary", np.ndarray]:
        """Build a vocabulary from word hashes and return it with each word's code."""
        codes, unique_hashes = pd.factorize(hashes)
        return cls(unique_hashes), codes

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's code, or -1 if it is not in the vocabulary."""
        return self.index.get_indexer(hashes)


def split_words(
    texts: Sequence[bytes], lower: bool = True, separators: bytes = WHITE_SPACE
) -> Words:
    """Tokenize UTF-8 texts into words. If ``lower`` is set, lowercase them first (A-Z only)."""
    # Pad the buffer so that an eight-byte read from any word start stays in bounds.
    joined = b"\n".join([*texts, b"\n" * 8])
    if lower:
        joined = joined.lower()
    word_mask = joined.translate(bytes(byte not in separators for byte in range(256)))
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(word_mask, dtype=bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    counts = np.diff(np.searchsorted(starts, text_offsets(texts)))
    return Words(
        counts,
        _hash_spans(joined, starts, ends),
        lengths_to_segment_ids(counts),
        starts,
        ends,
    )


def text_offsets(texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's starting byte offset in the concatenated buffer used by ``Words``."""
    return lengths_to_offsets([len(text) + 1 for text in texts])


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span from its length, its eight-byte chunks and their positions."""
    uint64_view = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_extra_chunks)
    positions = concat_ranges(1, n_extra_chunks)
    offsets = starts[span_ids] + 8 * positions
    mixed = mix64(
        uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mixed + positions.view(np.uint64) * GOLDEN_GAMMA))
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)
