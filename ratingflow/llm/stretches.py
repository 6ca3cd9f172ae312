"""Candidate filtering for word-level and byte-level substring deduplication, with no false negatives.

Shuffling every window would move many times the size of the corpus. Instead, each window is keyed by an
anchor: the hash of its minimizer, the n-gram with the lowest hash in the window (Roberts et al. 2004).
Identical windows have the same anchor, and runs of consecutive windows share one. A run with a unique
anchor cannot repeat elsewhere. The remaining candidate spans contain every occurrence of every repeated window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    RaggedArray,
    WordBoundaries,
    run_start_mask,
    make_list_array,
    mix_bits,
    lengths_to_offsets,
)
from ratingflow.llm.frames import stored, slice_text_batch
from ratingflow.scaling.scratch import release
from ratingflow.scaling.sizing import repartition_if_small

CHUNK_SYMBOLS = 1 << 16
_CANDIDATE_SPAN_SCHEMA = "doc_id bigint, start int, text binary"
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every n-gram of ``length`` consecutive symbols."""
    return mix_bits(
        _rolling_reduce(
            symbols.astype(np.uint64),
            length,
            lambda left, right: mix_bits(left) + right,
        )
    )


def hash_words(words: WordBoundaries, seed: int = 0) -> RaggedArray:
    """Return the 64-bit word hashes of each text."""
    encoded = words.spelled().to_binary().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary, repeat(seed)),
        np.uint64,
        len(vocabulary),
    )
    return RaggedArray(hashes[encoded.indices.to_numpy()], words.offsets)


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor. In a periodic run, it occurs at multiple positions."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    is_periodic: np.ndarray


def find_anchor_runs(symbols: RaggedArray, window: int, gram: int) -> AnchorRuns:
    """Group the windows of one or more rows into anchor runs, independently for each row."""
    chunk_runs = []
    for first_row, first_window, chunk in symbols.pieces(CHUNK_SYMBOLS, window - 1):
        rows, starts, *other_fields = _find_runs_in_chunk(chunk, window, gram)
        chunk_runs.append((first_row + rows, first_window + starts, *other_fields))
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs, strict=True)))


@dataclass(frozen=True)
class CandidateFilter:
    """Minimizer filter for windows of ``window`` words or bytes, using n-grams of length ``gram``.

    Unless ``within_documents`` is set, a window that repeats only within one document may be filtered out.
    """

    window: int
    gram: int
    by_words: bool
    within_documents: bool

    def list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, _, _, runs in self._steps(batches):
            offsets = lengths_to_offsets(np.bincount(runs.rows, minlength=len(batch)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "anchors": make_list_array(offsets, runs.anchors),
                }
            )

    def cut_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts, words, runs in self._steps(batches):
            is_candidate = ~_is_unique_run(runs, batch["lone_runs"]) | (
                runs.is_periodic & self.within_documents
            )
            first_runs = np.flatnonzero(
                run_start_mask(runs.rows, runs.starts // CHUNK_SYMBOLS, is_candidate)
            )
            n_symbols = (
                np.add.reduceat(runs.n_windows, first_runs)[is_candidate[first_runs]]
                + self.window
                - 1
            )
            first_runs = first_runs[is_candidate[first_runs]]
            rows = runs.rows[first_runs]
            starts = runs.starts[first_runs]
            if words:
                byte_starts = words.starts[words.offsets[rows] + starts]
                n_bytes = (
                    words.stops[words.offsets[rows] + starts + n_symbols - 1]
                    - byte_starts
                )
            else:
                byte_starts = texts.offsets[rows] + starts
                n_bytes = n_symbols
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts.astype(np.int32),
                    "text": texts.excerpts(byte_starts, n_bytes).to_binary(),
                }
            )

    def _steps(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[
        tuple[pa.RecordBatch, RaggedArray, WordBoundaries | None, AnchorRuns]
    ]:
        for batch in batches:
            for row_slice in slice_text_batch(batch["text"]):
                texts = RaggedArray.of_texts(batch["text"][row_slice])
                words = WordBoundaries.of(texts) if self.by_words else None
                symbols = hash_words(words) if words else texts
                yield batch[row_slice], texts, words, find_anchor_runs(
                    symbols, self.window, self.gram
                )


def find_candidate_spans(
    docs: DataFrame, canonical_ids: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return ``doc_id``, ``start`` (in symbols) and ``text`` of spans that may repeat among canonical documents.

    Anchors are only aggregated, never used as a join key, so a passage common to all documents causes no skew.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    unique_runs = (
        repartition_if_small(texts)
        .mapInArrow(
            candidate_filter.list_anchors, "doc_id bigint, anchors array<bigint>"
        )
        .join(canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        .select("doc_id", F.posexplode("anchors").alias("run", "anchor"))
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n_runs"),
            F.min("doc_id").alias("doc_id"),
            F.min("run").alias("run"),
        )
        .filter("n_runs = 1")
        .groupBy("doc_id", F.expr("shiftright(run, 6) AS page"))
        .agg(F.expr("bit_or(shiftleft(1L, run & 63)) AS bits"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("page", "bits")).alias("lone_runs"))
    )
    run_bitmaps = stored(canonical_ids.join(unique_runs, "doc_id", "left"))
    texts_with_bitmaps = texts.join(run_bitmaps.hint("shuffle_hash"), "doc_id")
    candidate_spans = stored(
        texts_with_bitmaps.mapInArrow(
            candidate_filter.cut_stretches, _CANDIDATE_SPAN_SCHEMA
        )
    )
    release(run_bitmaps)
    return candidate_spans


def find_canonical_doc_ids(docs: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` for each distinct text. Every window of a later copy is a duplicate."""
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    return stored(
        docs.groupBy(digest)
        .agg(F.min("doc_id").cast("bigint").alias("doc_id"))
        .select("doc_id")
    )


def _rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values, in passes that double the covered width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_runs_in_chunk(
    chunk: RaggedArray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    hashes = hash_ngrams(chunk.values, gram)
    # Pack the position into the low 32 bits so a window's minimum key identifies its leftmost minimizer.
    min_keys = _rolling_reduce(
        hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64),
        window - gram + 1,
        np.minimum,
    )
    is_run_start = run_start_mask(min_keys)
    is_run_start[chunk.offsets[chunk.offsets < len(is_run_start)]] = True
    positions = np.flatnonzero(is_run_start)
    rows = chunk.rows_at(positions)
    n_windows = np.minimum(
        np.diff(positions, append=len(is_run_start)),
        chunk.offsets[rows + 1] - window + 1 - positions,
    )
    positions, rows, n_windows = (
        column[n_windows > 0] for column in (positions, rows, n_windows)
    )
    starts = positions - chunk.offsets[rows]
    anchors = hashes[min_keys[positions] & _LOW_32_MASK].view(np.int64)

    # In periodic text the minimizer moves but the anchor stays the same; cap such runs at a few window lengths.
    first_runs = np.flatnonzero(run_start_mask(rows, anchors, starts // (4 * window)))
    is_periodic = np.diff(first_runs, append=len(rows)) > 1
    return (
        rows[first_runs],
        starts[first_runs],
        np.add.reduceat(n_windows, first_runs),
        anchors[first_runs],
        is_periodic,
    )


def _is_unique_run(runs: AnchorRuns, run_bitmaps: pa.Array) -> np.ndarray:
    pages = RaggedArray.of_lists(run_bitmaps, "page")
    bits = RaggedArray.of_lists(run_bitmaps, "bits")
    page_starts = np.searchsorted(
        runs.rows, pages.row_numbers()
    ) + 64 * pages.values.astype(np.int64)
    set_bits = np.flatnonzero(
        np.unpackbits(bits.values.astype("<i8").view(np.uint8), bitorder="little")
    )
    is_unique = np.zeros(len(runs.rows), bool)
    is_unique[page_starts[set_bits >> 6] + (set_bits & 63)] = True
    return is_unique
