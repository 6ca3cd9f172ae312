"""NumPy views over the Arrow batches passed to tasks, chunked to fit in the CPU cache."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACES = b" \t\n\v\f\r"
# Lookup tables that flag which byte values are part of a word.
NON_SPACE_TABLE = bytes(byte not in ASCII_SPACES for byte in range(256))
NON_PUNCTUATION_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > max_stops[:-1]
    return starts[is_first], max_stops[np.roll(is_first, -1)]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a fast, bijective bit-mixing hash to unsigned 64-bit integers."""
    mixed = (values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def slice_by_budget(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totaling at most ``max_size``. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that all rows with the same key are in one batch."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build one row of bytes per text. Null texts become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, field: str | None = None) -> Self:
        """Build from lists of numbers, or from one field of lists of structs. Null lists become empty rows."""
        values = lists.flatten().field(field) if field else lists.flatten()
        return cls(
            values.to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_integers(cls, rows: Iterable[Sequence[int]]) -> Self:
        """Build from rows of 32-bit integers, reading in chunks to limit the number of Python objects in memory."""
        values = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int32)]
        for chunk in batched(rows, 1 << 12):
            values.append(np.fromiter(chain.from_iterable(chunk), np.int32))
            lengths.append(np.fromiter(map(len, chunk), np.int32))
        return cls(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row_slice: slice) -> Self:
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Gather the given ranges of ``values`` into a new array with one row per range."""
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def without(self, starts: np.ndarray, stops: np.ndarray) -> Self:
        """Return a copy with the given ranges of ``values`` removed. Ranges must not overlap or cross rows."""
        keep_mask = np.ones(len(self.values), bool)
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
            keep_mask[start:stop] = False
        n_removed = np.bincount(self.rows_at(starts), stops - starts, len(self)).astype(
            np.int64
        )
        return type(self)(
            self.values[keep_mask], lengths_to_offsets(self.lengths - n_removed)
        )

    def pieces(self, chunk_size: int, overlap: int) -> Iterator[tuple[int, int, Self]]:
        """Yield bounded-size chunks as (first row index, offset within that row, chunk).

        Short rows are batched without splitting. A long row is split separately at multiples of ``chunk_size``,
        with each chunk extended by ``overlap`` values, so its split points don't depend on other rows.
        """
        for row_slice in slice_by_budget(self.offsets, chunk_size):
            chunk = self[row_slice]
            if len(chunk.values) <= chunk_size:
                yield row_slice.start, 0, chunk
                continue
            for start in range(0, len(chunk.values), chunk_size):
                values = chunk.values[start : start + chunk_size + overlap]
                yield row_slice.start, start, type(self)(
                    values, np.array([0, len(values)])
                )

    def ascii_lower(self) -> Self:
        return type(self)(
            np.frombuffer(self.values.tobytes().lower(), np.uint8), self.offsets
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


@dataclass(frozen=True)
class Spans:
    """Sorted, merged intervals within rows, with positions relative to the start of each row."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def union_of(cls, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Self:
        row_offsets = rows.astype(np.int64) << 32
        starts, stops = merge_spans(row_offsets + starts, row_offsets + stops)
        return cls(starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF)

    def totals(self, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.stops - self.starts, n_rows).astype(np.int64)

    def to_lists(self, n_rows: int) -> pa.ListArray:
        offsets = np.searchsorted(self.rows, np.arange(n_rows + 1))
        return make_list_array(
            offsets, make_struct_array(start=self.starts, stop=self.stops)
        )


@dataclass(frozen=True)
class WordBoundaries:
    """Start and stop byte positions of the words in a batch; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    texts: RaggedArray
    in_word: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, word_byte_table: bytes = NON_SPACE_TABLE) -> Self:
        in_word = np.frombuffer(texts.values.tobytes().translate(word_byte_table), bool)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[:-1] & in_word[1:]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(
            texts, in_word, starts, stops, np.searchsorted(starts, texts.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spelled(self) -> RaggedArray:
        """Return one row of bytes per word."""
        return RaggedArray(
            self.texts.values[self.in_word],
            lengths_to_offsets(self.stops - self.starts),
        )

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the space-joined words and their offsets; words ``i:j`` span bytes ``offsets[i]:offsets[j] - 1``."""
        all_words = make_list_array(
            np.array([0, len(self.starts)]), self.spelled().to_binary()
        )
        return pc.binary_join(all_words, b" ")[0].as_py(), lengths_to_offsets(
            self.stops - self.starts + 1
        )

    def texts_without(self, spans: Spans) -> pa.StringArray:
        """Return the texts with the given word spans and their trailing separators removed."""
        start_idx = self.offsets[spans.rows] + spans.starts
        stop_idx = self.offsets[spans.rows] + spans.stops
        next_starts = np.append(self.starts, len(self.texts.values))[stop_idx]
        result = self.texts.without(
            self.starts[start_idx],
            np.minimum(next_starts, self.texts.offsets[spans.rows + 1]),
        )
        return result.to_binary().view(pa.string())
