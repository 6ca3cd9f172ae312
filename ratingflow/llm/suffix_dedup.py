"""Suffix-array deduplication: remove all but the first occurrence of each long byte sequence.

A global suffix array would require shuffling several integers per byte. Instead, the text is partitioned
by content: candidate spans are split into segments whose windows share an anchor, so all occurrences
of a window are co-located in one shard. Each shard's suffixes are sorted by bucket-pointer refinement,
and the earliest occurrence in each bucket is kept.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    RaggedArray,
    Spans,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    slice_by_budget,
    make_struct_array,
    rebatch_by_key,
)
from ratingflow.llm.frames import (
    SPANS_TYPE,
    deduplicate_by_id,
    sliced_udf,
    stored,
    slice_text_batch,
    temp_column_name,
    expand_struct,
)
from ratingflow.llm.stretches import (
    CandidateFilter,
    find_anchor_runs,
    find_canonical_doc_ids,
    find_candidate_spans,
)
from ratingflow.llm.suffix_buckets import compute_bucket_pointers
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.scratch import release
from ratingflow.scaling.sizing import shuffle_partitions

SHARD_BYTES = (1 << 16) - 1
_SEGMENT_SCHEMA = "anchor bigint, n_bytes int, doc_id bigint, start int, text binary"
_RUN_SCHEMA = "doc_id bigint, start int, stop int"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` bytes that also starts earlier in the input.

    Occurrences are ordered by ``doc_id``, then by byte offset. Adds ``n_bytes``, ``n_removed``, ``spans``
    (the maximal removed byte ranges) and ``kept_bytes``, which is binary because a removal may split a
    multibyte character. Null text is treated as empty, and text shorter than the window is unchanged.
    Rows with a null id are dropped; for duplicate ids, the row whose text sorts last is kept.
    ``anchor_bytes`` limits how much a task sorts at once and does not affect the result.
    """
    if window < 1:
        raise ValueError("The window needs at least one byte")
    docs = deduplicate_by_id(docs)
    canonical_ids = find_canonical_doc_ids(docs)
    candidate_filter = CandidateFilter(
        window, gram=(window + 3) // 4, by_words=False, within_documents=True
    )
    bounds_col = temp_column_name()
    repeats = _find_repeat_bounds(
        find_candidate_spans(docs, canonical_ids, candidate_filter),
        window,
        candidate_filter.gram,
        anchor_bytes,
    )
    bounds = canonical_ids.join(repeats, "doc_id", "left").select(
        "doc_id", F.coalesce("bounds", F.array()).alias(bounds_col)
    )
    result_type = (
        f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept_bytes binary"
    )
    remove_repeats_udf = sliced_udf(
        partial(_remove_repeats, window=window), result_type
    )
    joined = docs.join(bounds.hint("shuffle_hash"), "doc_id", "left")
    return expand_struct(
        joined, remove_repeats_udf(F.col("text").cast("binary"), bounds_col)
    ).drop(bounds_col)


def _find_repeat_bounds(
    candidate_spans: DataFrame, window: int, gram: int, anchor_bytes: int
) -> DataFrame:
    """Return the sorted, alternating start and stop offsets of each document's runs of repeated windows.

    Repeated windows are the candidate windows minus the first occurrences, which are a subset of them.
    Skewed anchors are not sorted directly: their segments are deduplicated and split again using longer
    n-grams, up to the full window length, at which point only identical windows share an anchor.
    """
    runs = [
        stored(
            candidate_spans.selectExpr(
                "doc_id", "start", f"start + length(text) - {window - 1} AS stop"
            )
        )
    ]
    find_first_runs = partial(_find_first_occurrences, window=window)
    while candidate_spans is not None:
        segments = stored(
            candidate_spans.mapInArrow(
                partial(_split_into_segments, window=window, gram=gram), _SEGMENT_SCHEMA
            )
        )
        release(candidate_spans)
        skewed_anchors = _find_skewed_anchors(
            segments if gram < window else segments.limit(0), anchor_bytes
        )
        shards = _deduplicate_segments(
            skew_join(segments, skewed_anchors, "anchor", "left_anti").repartition(
                "anchor"
            )
        )
        runs.append(
            stored(
                shards.sortWithinPartitions("anchor").mapInArrow(
                    find_first_runs, _RUN_SCHEMA
                )
            )
        )
        skewed_segments = _deduplicate_segments(
            skew_join(segments, skewed_anchors, "anchor", "left_semi")
        )
        candidate_spans = None if skewed_anchors.isEmpty() else stored(skewed_segments)
        gram = window - (window - gram) // 6
        release(segments)
    bounds = reduce(DataFrame.union, runs).select(
        "doc_id", F.explode(F.array("start", "stop")).alias("bound")
    )
    return bounds.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("bound")).alias("bounds")
    )


def _find_skewed_anchors(segments: DataFrame, anchor_bytes: int) -> DataFrame:
    """Return anchors whose total size exceeds ``anchor_bytes``, or both ``SHARD_BYTES`` and the mean partition size."""
    mean_partition_bytes = (
        segments.agg(F.sum("n_bytes")).first()[0] or 0
    ) // shuffle_partitions(segments)
    sizes = segments.groupBy("anchor").agg(F.sum("n_bytes").alias("n_bytes"))
    skewed_anchors = sizes.filter(
        F.col("n_bytes") > min(anchor_bytes, max(SHARD_BYTES, mean_partition_bytes))
    )
    return stored(skewed_anchors.select("anchor").hint("rebalance"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    return (
        segments.groupBy("anchor", "text")
        .agg(earliest)
        .select("anchor", "earliest.*", "text")
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_text_batch(batch["text"]):
            sub_batch = batch[row_slice]
            texts = RaggedArray.of_texts(sub_batch["text"])
            runs = find_anchor_runs(texts, window, gram)
            n_bytes = runs.n_windows + window - 1
            for run_slice in slice_by_budget(lengths_to_offsets(n_bytes), 1 << 19):
                source_rows = runs.rows[run_slice]
                starts = runs.starts[run_slice]
                yield pa.record_batch(
                    {
                        "anchor": runs.anchors[run_slice],
                        "n_bytes": n_bytes[run_slice].astype(np.int32),
                        "doc_id": sub_batch["doc_id"].take(source_rows),
                        "start": (
                            sub_batch["start"].to_numpy()[source_rows] + starts
                        ).astype(np.int32),
                        "text": texts.excerpts(
                            texts.offsets[source_rows] + starts, n_bytes[run_slice]
                        ).to_binary(),
                    }
                )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        group_offsets = np.append(
            np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(batch)
        )
        shards = slice_by_budget(
            RaggedArray.of_texts(batch["text"]).offsets[group_offsets], SHARD_BYTES
        )
        yield pa.concat_batches(
            [
                _find_first_runs_in_shard(
                    batch[group_offsets[shard.start] : group_offsets[shard.stop]],
                    window,
                )
                for shard in shards
            ]
        )


def _find_first_runs_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of windows that are the earliest in their bucket of the shard's suffix array."""
    shard = shard.take(
        np.lexsort((shard["start"].to_numpy(), shard["doc_id"].to_numpy()))
    )
    texts = RaggedArray.of_texts(shard["text"])
    window_starts = concat_ranges(texts.offsets[:-1], texts.lengths - window + 1)
    buckets = compute_bucket_pointers(texts.values, window)[window_starts]
    earliest = np.full(len(texts.values), len(texts.values))
    np.minimum.at(earliest, buckets, window_starts)
    first_occurrences = window_starts[earliest[buckets] == window_starts]

    rows = texts.rows_at(first_occurrences)
    run_offsets = np.flatnonzero(
        run_start_mask(rows, first_occurrences - np.arange(len(first_occurrences)))
    )
    rows = rows[run_offsets]
    starts = (
        shard["start"].to_numpy()[rows]
        + first_occurrences[run_offsets]
        - texts.offsets[rows]
    )
    stops = starts + np.diff(run_offsets, append=len(first_occurrences))
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def _remove_repeats(
    column: pa.Array, bound_lists: pa.Array, window: int
) -> pa.StructArray:
    """Remove repeated bytes from each text. A null bounds list marks an exact duplicate, whose windows all repeat."""
    texts = RaggedArray.of_texts(column)
    bounds = RaggedArray.of_lists(bound_lists)
    rows = bounds.row_numbers()[::2]
    starts = bounds.values[::2]
    stops = bounds.values[1::2]
    duplicate_rows = np.flatnonzero(
        bound_lists.is_null().to_numpy(zero_copy_only=False)
    )
    rows = np.append(rows, duplicate_rows)
    starts = np.append(starts, np.zeros_like(duplicate_rows))
    stops = np.append(stops, texts.lengths[duplicate_rows] - window + 1)
    has_windows = stops > starts
    spans = Spans.union_of(
        rows[has_windows], starts[has_windows], stops[has_windows] + window - 1
    )
    deduplicated_texts = texts.without(
        texts.offsets[spans.rows] + spans.starts,
        texts.offsets[spans.rows] + spans.stops,
    )
    return make_struct_array(
        n_bytes=texts.lengths,
        n_removed=spans.totals(len(texts)),
        spans=spans.to_lists(len(texts)),
        kept_bytes=deduplicated_texts.to_binary(),
    )
