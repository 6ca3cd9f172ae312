"""Suffix sorting for a single shard by bucket-pointer refinement (Schürmann and Stoye 2007).

A bucket is a range of the suffix array whose suffixes share a prefix, and a suffix's pointer is the start
index of its bucket. Initial buckets come from q-grams. A bucket with a common prefix of length ``d`` is then
sorted by the pointers of the suffixes at offsets ``d``, ``2d``, ..., each of which represents ``d`` symbols.
Pointers are updated in place, so each refinement reuses them and multiplies the sorted prefix length.
"""

import numpy as np

from ratingflow.llm.batches import run_start_mask

KEY_BITS = 64


def compute_bucket_pointers(
    symbols: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Return, for each suffix, the number of suffixes that sort before it on their first ``depth`` symbols.

    Two suffixes of at least ``depth`` symbols share a pointer if and only if those prefixes match. If
    ``depth`` is omitted and the last symbol is unique, the result is the inverse suffix array.
    """
    n = len(symbols)
    depth = depth or n
    symbol_bits = max(1, int(symbols.max(initial=0)).bit_length())
    q = min(KEY_BITS // symbol_bits, depth)
    symbols_u64 = symbols.astype(np.uint64)
    qgrams = np.zeros(n, np.uint64)
    for offset in range(q):
        qgrams <<= np.uint64(symbol_bits)
        qgrams[: max(0, n - offset)] |= symbols_u64[offset:]

    pointers = np.zeros(n, np.uint32)
    _refine_buckets(pointers, _split_buckets(pointers, np.arange(n), qgrams), q, depth)
    return pointers


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, prefix_len: int, depth: int
) -> None:
    """Recursively refine the buckets of ``suffixes`` from a common prefix of ``prefix_len`` symbols to ``depth``."""
    if prefix_len < depth and len(suffixes):
        next_prefix_len = min(
            prefix_len * (KEY_BITS // len(pointers).bit_length()), depth
        )
        _refine_buckets(
            pointers,
            _split_buckets(
                pointers,
                suffixes,
                _pack_sort_keys(pointers, suffixes, prefix_len, next_prefix_len),
            ),
            next_prefix_len,
            depth,
        )


def _pack_sort_keys(
    pointers: np.ndarray, suffixes: np.ndarray, prefix_len: int, next_prefix_len: int
) -> np.ndarray:
    """Pack the pointers covering each suffix's first ``next_prefix_len`` symbols into one sort key."""
    keys = pointers[suffixes].astype(np.uint64)
    for offset in range(prefix_len, next_prefix_len, prefix_len):
        keys <<= np.uint64(len(pointers).bit_length())
        keys |= pointers.take(
            suffixes + min(offset, next_prefix_len - prefix_len), mode="clip"
        )
    return keys


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by ``keys``, update ``pointers`` in place, and return the suffixes that still share a bucket.

    ``suffixes`` must contain whole buckets, and ``keys`` must preserve the existing bucket order.
    """
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_bucket_start = run_start_mask(keys[order])
    old_pointers = pointers[suffixes]
    positions = np.arange(len(suffixes), dtype=np.uint32)
    new_starts, old_starts = (
        np.maximum.accumulate(positions * mask)
        for mask in (is_bucket_start, run_start_mask(old_pointers))
    )
    pointers[suffixes] = old_pointers + new_starts - old_starts
    return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]
