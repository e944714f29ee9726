"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with batched search."""

import numpy as np

from chartlake.llm.arrays import lengths_to_offsets, run_start_mask

SAMPLE_STEP = 8


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - int(self.before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.before[word_idx] + np.bitwise_count(self.words[word_idx] & mask)

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits through a stable partition of zeros before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """Supports rank and access queries on a symbol sequence, using one bit vector per level.

    Each level stores its nodes contiguously, with all left children first (the "wavelet matrix"
    layout of Claude and Navarro, 2012), so no node boundaries need to be stored.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self.levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_offsets = np.flatnonzero(run_start_mask(symbols))
        self.leaf_starts = np.zeros(alphabet_size, dtype=np.int64)
        self.leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, vector in enumerate(self.levels):
            positions = vector.follow(positions, symbols & (1 << level) != 0)
        return positions - self.leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (number of earlier occurrences)."""
        symbols = np.zeros(len(positions), dtype=np.int64)
        for level, vector in enumerate(self.levels):
            bits = vector.at(positions)
            symbols |= bits.astype(np.int64) << level
            positions = vector.follow(positions, bits)
        return symbols, positions - self.leaf_starts[symbols]


class FMIndex:
    """Counts and locates patterns in a text, which must use every symbol from 1 to its maximum."""

    def __init__(self, text: np.ndarray, sample_step: int = SAMPLE_STEP):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self.first_rows = lengths_to_offsets(np.bincount(text))
        self.transform = WaveletTree(text[suffix_array - 1], len(self.first_rows) - 1)
        is_sampled = suffix_array % sample_step == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each pattern (a non-empty slice of ``symbols``).

        Runs backward search on all patterns at once, dropping each when its row range is empty.
        """
        last_symbols = symbols[starts + lengths - 1]
        bounds = np.stack(
            [self.first_rows[last_symbols], self.first_rows[last_symbols + 1]]
        )
        active, depth = np.arange(len(starts)), 1
        while len(
            active := active[
                (lengths[active] > depth) & (bounds[0, active] < bounds[1, active])
            ]
        ):
            depth += 1
            symbol = symbols[starts[active] + lengths[active] - depth]
            bounds[:, active] = self.first_rows[symbol] + self.transform.rank(
                symbol, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), dtype=np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            found = self.sampled.at(rows)
            positions[pending[found]] = (
                self.samples[self.sampled.rank(rows[found])] + steps
            )
            symbols, ranks = self.transform.access(rows[~found])
            rows = self.first_rows[symbols] + ranks
            pending = pending[~found]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel.

    Uses prefix doubling and re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    bits_per_symbol = max(int(text.max()), 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    keys = np.zeros(size, dtype=np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: max(size - offset, 0)] |= text[offset:]
    suffix_array = np.arange(size)
    ranks = np.empty(size, dtype=np.int64)
    rows = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        tied = suffix_array[rows] = suffix_array[rows][order]
        is_group_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[unresolved], tied[unresolved]
        keys = ranks[tied] * size + ranks[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
