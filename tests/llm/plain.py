"""Naive reference implementations that compute the expected output of the operators."""

import hashlib
import re
from collections.abc import Iterable, Mapping
from itertools import groupby

import numpy as np
import xxhash

Texts = Mapping[int, str | None]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def mask_to_spans(mask: Iterable[bool]) -> list[dict[str, int]]:
    spans, start = [], 0
    for is_marked, run in groupby(mask):
        stop = start + len(list(run))
        spans += [{"start": start, "stop": stop}] * bool(is_marked)
        start = stop
    return spans


def mark_duplicate_words(texts: Texts, window: int) -> dict[int, np.ndarray]:
    """Return per-document masks of the words covered by an n-gram that also occurs in a document with a lower id."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            b" ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        masks[doc_id] = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                masks[doc_id][start : start + window] = True
        seen.update(ngrams)
    return masks


def mark_duplicate_bytes(texts: Texts, window: int) -> dict[int, np.ndarray]:
    """Return per-document masks of the bytes covered by a byte n-gram that also occurs earlier in the corpus."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        masks[doc_id] = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                masks[doc_id][start : start + window] = True
            seen.add(data[start : start + window])
    return masks


def kept_bytes(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def remove_marked_words(text: str | None, mask: np.ndarray) -> list[bytes]:
    return [
        word
        for word, is_marked in zip(split_words(text), mask, strict=True)
        if not is_marked
    ]


def tokenize_for_benchmark(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def contamination(
    texts: Texts, benchmark_items: Iterable[tuple], window: int
) -> dict[int, tuple[np.ndarray, list[str]]]:
    """Return each document's mask of contaminated words and the ids of the matching benchmark items."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        if words := tokenize_for_benchmark(text):
            for start in range(max(1, len(words) - window + 1)):
                ngram_index.setdefault(words[start : start + window], set()).add(
                    item_id
                )
    results = {}
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize_for_benchmark(text)
        mask, item_ids = np.zeros(len(words), bool), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matching_ids := ngram_index.get(words[start : start + length]):
                    mask[start : start + length] = True
                    item_ids |= matching_ids
        results[doc_id] = mask, sorted(map(str, item_ids - {None}))
    return results


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = [word.lower() for word in split_words(text)]
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42)
            for i in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    doc_ids = np.array(list(fingerprints))
    hashes = np.array(list(fingerprints.values()), np.uint64)
    labels = {}
    for root_id in sorted(fingerprints):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in labels:
                labels[doc_id] = root_id
                stack += doc_ids[
                    np.bitwise_count(hashes ^ np.uint64(fingerprints[doc_id]))
                    <= max_distance
                ].tolist()
    return labels


def top_k(
    queries: Mapping[int, list[int]], vectors: Mapping[int, list[int]], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        neighbors += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbors
