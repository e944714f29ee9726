"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from collections.abc import Sequence
from itertools import count
from math import isqrt

import numpy as np

from chartlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from chartlake.llm.words import split_words

EMPTY = np.iinfo(np.uint64).max
# A signature value stores a rank in its high bits and a uniform fraction in the remaining bits.
_RANK_BITS = 16


def compute_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts)
    _, shingles = words.windows(width)
    sizes = np.maximum(words.counts - width + 1, 0)

    short_ids = np.flatnonzero((sizes == 0) & (words.counts > 0))
    starts = lengths_to_offsets(words.counts)[short_ids]
    lengths = words.counts[short_ids]
    short_hashes = np.zeros(len(short_ids), dtype=np.uint64)
    for offset in range(width - 1):
        has_word = offset < lengths
        short_hashes[has_word] = (
            short_hashes[has_word] * GOLDEN_GAMMA
            + words.hashes[starts[has_word] + offset]
        )
    shingles = np.insert(shingles, lengths_to_offsets(sizes)[short_ids], short_hashes)
    sizes[short_ids] = 1

    offsets = lengths_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    text_ids = lengths_to_segment_ids(sizes)
    distinct_mask = run_start_mask(shingles) | run_start_mask(text_ids)
    return shingles[distinct_mask], np.bincount(
        text_ids[distinct_mask], minlength=len(texts)
    )


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Compute a signature of ``length`` values for each set.

    Two signatures match at a position with probability equal to the sets' Jaccard similarity.

    Each element has its own permutation of the positions and generates the candidate value
    ``j + uniform`` for the position of rank ``j``; each position keeps the minimum. With one
    candidate per element and rank, the minima tend to come from different elements, which lowers the
    variance. A set stops early once all its positions are filled, since later ranks are always larger.

    Each permutation is a random arithmetic progression modulo a prime. Any two of its positions are
    distributed as in a fully random permutation, without needing a table per element.
    """
    prime = next(
        n for n in count(max(length, 2)) if all(n % d for d in range(2, isqrt(n) + 1))
    )
    signatures = np.full((len(sizes), prime), EMPTY, dtype=np.uint64)
    state = mix64(elements)
    position = (((state >> 32) * np.uint64(prime)) >> 32).view(np.int64)
    stride = (((state & 0xFFFFFFFF) * np.uint64(prime - 1)) >> 32).view(np.int64) + 1
    row_offset = lengths_to_segment_ids(sizes) * prime
    active_sets = np.flatnonzero(sizes)
    for rank in range(prime):
        state += GOLDEN_GAMMA
        candidates = (mix64(state) >> _RANK_BITS) | np.uint64(rank << (64 - _RANK_BITS))
        np.minimum.at(signatures.reshape(-1), row_offset + position, candidates)
        is_incomplete = signatures[active_sets].max(axis=1) == EMPTY
        if not is_incomplete.any():
            break
        if not is_incomplete.all():
            active = np.repeat(is_incomplete, sizes[active_sets])
            state = state[active]
            position = position[active]
            stride = stride[active]
            row_offset = row_offset[active]
            active_sets = active_sets[is_incomplete]
        position += stride
        position -= prime * (position >= prime)
    return signatures[:, :length]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeded by band index so different bands do not match."""
    banded = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for position in range(banded.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + banded[:, :, position])
    return keys
