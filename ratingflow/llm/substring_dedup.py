"""Substring deduplication on a De Bruijn graph of words.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk.
Edges shared by multiple documents are compacted into unitigs: maximal paths that no walk enters or
leaves partway. A unitig is identified by its source, the document and offset of its first occurrence.
The graph stores only hashes, so the words of every later visit are verified against those at the source.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    RaggedArray,
    Spans,
    WordBoundaries,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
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
    find_canonical_doc_ids,
    hash_ngrams,
    find_candidate_spans,
    hash_words,
)
from ratingflow.scaling.scratch import release

HASH_SEEDS = range(4)
_EDGE = ["from_node", "to_node"]
_SOURCE = ["source_doc_id", "source_start"]
_STEP_SCHEMA = "from_node bigint, to_node bigint, doc_id bigint, stretch int, start int, before bigint, after bigint"
_END_OF_WALK = 0


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, ``spans``
    (the maximal removed word ranges) and ``kept_text`` (the remaining text with its original spacing).
    Repeats within a single document are kept. Null text has no words and stays null. Rows with a null id
    are dropped; for duplicate ids, the row whose text sorts last is kept.
    """
    if window < 2:
        raise ValueError("The window needs at least two words")
    docs = deduplicate_by_id(docs)
    canonical_ids = find_canonical_doc_ids(docs)
    candidate_filter = CandidateFilter(
        window, gram=(window + 4) // 5, by_words=True, within_documents=False
    )
    passages_col = temp_column_name()
    passages = (
        _find_repeated_passages(
            find_candidate_spans(docs, canonical_ids, candidate_filter), window
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "n_words")).alias("passages"))
    )
    doc_passages = canonical_ids.join(passages, "doc_id", "left").select(
        "doc_id", F.coalesce("passages", F.array()).alias(passages_col)
    )
    result_type = (
        f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text string"
    )
    remove_passages_udf = sliced_udf(
        partial(_remove_passages, window=window), result_type
    )
    joined = docs.join(doc_passages.hint("shuffle_hash"), "doc_id", "left")
    result = expand_struct(
        joined, remove_passages_udf(F.col("text").cast("binary"), passages_col)
    ).drop(passages_col)
    return result.withColumn(
        "kept_text", F.when(F.col("text").isNotNull(), F.col("kept_text"))
    )


def walk_steps(candidate_spans: DataFrame, window: int, seed: int = 0) -> DataFrame:
    """Return one edge per window in the candidate spans, with its position and the adjacent words' hashes."""
    return candidate_spans.mapInArrow(
        partial(_emit_walk_steps, window=window, seed=seed), _STEP_SCHEMA
    )


def find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return edges shared by multiple documents, with their source and whether walks branch at either end."""

    def is_branching(neighbor_col: str) -> Column:
        return (F.min(neighbor_col) != F.max(neighbor_col)) | (
            F.min(neighbor_col) == _END_OF_WALK
        )

    source = F.struct(
        F.col("doc_id").alias("source_doc_id"), F.col("start").alias("source_start")
    )
    return (
        steps.groupBy(*_EDGE)
        .agg(
            F.min(source).alias("source"),
            F.max("doc_id").alias("last_doc_id"),
            is_branching("before").alias("branches_in"),
            is_branching("after").alias("branches_out"),
        )
        .filter("last_doc_id > source.source_doc_id")
        .select(*_EDGE, "source.*", "branches_in", "branches_out")
    )


def build_unitigs(edges: DataFrame) -> DataFrame:
    """Return the first edge, source and ``n_edges`` of each maximal nonbranching path.

    A self-join on the shared node links each edge to its only successor. Unmatched or branching endpoints
    start or end a path. Paths are contiguous in their source document, so each start pairs with the next
    end in that document. Long paths therefore need no extra passes, and cycles need no special handling.
    """
    outgoing = edges.select(
        *_EDGE, *_SOURCE, "branches_in", F.col("from_node").alias("node")
    )
    incoming = edges.selectExpr(
        "to_node AS node",
        "source_doc_id",
        "source_start + 1 AS source_start",
        "branches_out",
    )
    endpoints = outgoing.join(incoming, ["node", *_SOURCE], "full").filter(
        "coalesce(branches_in OR branches_out, true)"
    )
    descending_window = Window.partitionBy("source_doc_id").orderBy(
        F.desc("source_start")
    )
    path_end = F.when(F.col("branches_out").isNotNull(), F.col("source_start"))
    next_path_end = F.min(path_end).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        endpoints.withColumn("n_edges", next_path_end - F.col("source_start"))
        .filter("branches_in IS NOT NULL")
        .select(*_EDGE, *_SOURCE, "n_edges")
    )


def _find_repeated_passages(candidate_spans: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``n_words`` of each visit to a unitig first seen in another document.

    A mismatch between a visit's words and the source's indicates a hash collision; retry with the next seed.
    """
    for seed in HASH_SEEDS:
        steps = walk_steps(candidate_spans, window, seed)
        edges = stored(find_repeated_edges(steps))
        unitigs = stored(build_unitigs(edges))
        release(edges)
        # Both unitig joins read directly from shuffles, so Spark can split skewed partitions across tasks.
        visits = steps.join(unitigs.hint("shuffle_hash"), _EDGE).withColumn(
            "n_words", F.col("n_edges") + window - 1
        )
        visits = stored(_with_digests(visits, candidate_spans))
        source_visits = visits.filter("doc_id = source_doc_id AND start = source_start")
        passages = stored(
            visits.filter("doc_id > source_doc_id")
            .join(
                source_visits.select(*_SOURCE, F.col("digest").alias("source_digest")),
                _SOURCE,
                "left",
            )
            .selectExpr(
                "doc_id", "start", "n_words", "digest <=> source_digest AS is_verified"
            )
        )
        release(unitigs, visits)
        if passages.filter("NOT is_verified").count() == 0:
            release(candidate_spans)
            return passages
    raise RuntimeError(
        f"Hashes of different words collided under all of {len(HASH_SEEDS)} seeds"
    )


def _with_digests(visits: DataFrame, candidate_spans: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` of the words covered by each visit."""
    digest_udf = sliced_udf(_digest_visits, "array<binary>")
    return (
        visits.groupBy("doc_id", "stretch")
        .agg(F.collect_list(F.struct("start", "n_words", *_SOURCE)).alias("visit"))
        .hint("shuffle_hash")
        .join(
            candidate_spans.withColumnRenamed("start", "stretch"), ["doc_id", "stretch"]
        )
        .withColumn("digest", digest_udf("text", "stretch", "visit"))
        .select("doc_id", F.inline(F.arrays_zip("visit", "digest")))
        .select("doc_id", "visit.*", "digest")
    )


def _emit_walk_steps(
    batches: Iterator[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_text_batch(batch["text"], 1 << 19):
            sub_batch = batch[row_slice]
            word_hashes = hash_words(
                WordBoundaries.of(RaggedArray.of_texts(sub_batch["text"])), seed
            )
            n_edges = word_hashes.lengths - window + 1
            positions = concat_ranges(word_hashes.offsets[:-1], n_edges)
            walk_offsets = lengths_to_offsets(n_edges)
            nodes = hash_ngrams(word_hashes.values, window - 1).view(np.int64)
            hashes = word_hashes.values.view(np.int64)
            prev_hashes = hashes[positions - 1]
            next_hashes = hashes.take(positions + window, mode="clip")
            prev_hashes[walk_offsets[:-1]] = next_hashes[walk_offsets[1:] - 1] = (
                _END_OF_WALK
            )
            span_starts = sub_batch["start"].to_numpy()
            yield pa.record_batch(
                {
                    "from_node": nodes[positions],
                    "to_node": nodes[positions + 1],
                    "doc_id": np.repeat(sub_batch["doc_id"].to_numpy(), n_edges),
                    "stretch": np.repeat(span_starts, n_edges),
                    "start": concat_ranges(span_starts, n_edges).astype(np.int32),
                    "before": prev_hashes,
                    "after": next_hashes,
                }
            )


def _digest_visits(
    texts: pa.Array, stretch: pa.Array, visits: pa.Array
) -> pa.ListArray:
    words = WordBoundaries.of(RaggedArray.of_texts(texts))
    starts = RaggedArray.of_lists(visits, "start")
    normalized_text, offsets = words.single_spaced()
    first_words = starts.values + np.repeat(
        words.offsets[:-1] - stretch.to_numpy(), starts.lengths
    )
    stops = (
        offsets.take(
            first_words + RaggedArray.of_lists(visits, "n_words").values, mode="clip"
        )
        - 1
    )
    bounds = zip(offsets[first_words].tolist(), stops.tolist(), strict=True)
    digests = [
        hashlib.sha256(normalized_text[start:stop]).digest() for start, stop in bounds
    ]
    return make_list_array(starts.offsets, pa.array(digests, pa.binary()))


def _remove_passages(
    texts: pa.Array, passages: pa.Array, window: int
) -> pa.StructArray:
    """Remove passages from each text. A null passage list marks an exact duplicate, whose windows all repeat."""
    words = WordBoundaries.of(RaggedArray.of_texts(texts))
    starts = RaggedArray.of_lists(passages, "start")
    duplicate_rows = np.flatnonzero(
        passages.is_null().to_numpy(zero_copy_only=False) & (words.counts >= window)
    )
    spans = Spans.union_of(
        np.append(starts.row_numbers(), duplicate_rows),
        np.append(starts.values, np.zeros_like(duplicate_rows)),
        np.append(
            starts.values + RaggedArray.of_lists(passages, "n_words").values,
            words.counts[duplicate_rows],
        ),
    )
    return make_struct_array(
        n_words=words.counts,
        n_removed=spans.totals(len(texts)),
        spans=spans.to_lists(len(texts)),
        kept_text=words.texts_without(spans),
    )
