"""FM-index for a single shard (Ferragina and Manzini 2000). All lookups are vectorized over arrays of queries."""

import numpy as np

from ratingflow.llm.batches import lengths_to_offsets
from ratingflow.llm.suffix_buckets import compute_bucket_pointers


class RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Wavelet tree with one bit vector per level (the wavelet matrix layout of Claude and Navarro 2012).

    Levels run from the least to the most significant bit, which leaves the symbols sorted. Traversing
    from a position therefore yields the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zeros = symbols.compress(~bits)
            self._levels.append((RankBitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping for ``symbols``, defaulting to the symbols stored at ``positions``."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            is_bit_set = bits[positions] if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(is_bit_set, n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sampling`` text positions."""

    def __init__(self, symbols: np.ndarray, sampling: int = 8):
        text = np.append(symbols, 0).astype(np.uint32)
        suffix_ranks = compute_bucket_pointers(text).astype(np.intp)
        bwt = np.empty_like(text)
        is_sampled = np.zeros(len(text), bool)
        bwt[suffix_ranks] = np.roll(text, 1)
        is_sampled[suffix_ranks[::sampling]] = True
        self._n_rows = len(text)
        self._transform = WaveletTree(bwt)
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = sampling * np.argsort(suffix_ranks[::sampling])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and suffix array ranges of the patterns ``symbols[start:start + length]`` that match.

        Uses backward search: each step prepends one symbol to every pattern that still has matches.
        A negative symbol represents one that does not occur in the text.
        """
        n_missing = lengths_to_offsets(symbols < 0)
        low = np.zeros(len(starts), np.int64)
        high = np.where(
            n_missing[starts + lengths] == n_missing[starts], self._n_rows, 0
        )
        active, n_read = np.arange(len(starts)), 0
        while len(
            active := active[(low[active] < high[active]) & (lengths[active] > n_read)]
        ):
            n_read += 1
            next_symbols = symbols[starts[active] + lengths[active] - n_read]
            low[active], high[active] = self._transform.sorted_rank(
                np.stack([low[active], high[active]]), next_symbols
            )
        matched = np.flatnonzero(low < high)
        return matched, low[matched], high[matched]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            n_steps = n_steps + 1
        return positions
