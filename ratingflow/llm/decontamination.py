"""Benchmark decontamination: find n-gram overlap between benchmark items and training documents.

Each task builds a word-level FM-index over its documents, one shard of a few megabytes at a time.
Benchmark n-grams are matched by backward search, and their occurrences are merged into spans.
The corpus is scanned once per benchmark block and is never shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    NON_PUNCTUATION_TABLE,
    RaggedArray,
    Spans,
    WordBoundaries,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from ratingflow.llm.fm_index import FmIndex
from ratingflow.llm.frames import SPANS_TYPE, sliced_udf, stored, expand_struct
from ratingflow.scaling.ranking import with_running_total
from ratingflow.scaling.scratch import release
from ratingflow.scaling.sizing import repartition_if_small

SHARD_BYTES = 2 << 20
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_RESULT_TYPE = f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>, clean_text string"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by a benchmark n-gram of ``window`` words.

    ``benchmark_df`` has ``item_id`` and ``text`` columns; an item shorter than ``window`` is one n-gram.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds ``n_words``,
    ``n_hit``, ``spans`` (maximal ranges of matched words), ``item_ids`` (distinct, sorted as strings),
    ``clean_text`` (the text with the spans removed) and ``contaminated`` (true if the fraction of
    matched words is nonzero and at least ``min_share``).

    Rows are processed independently. Null texts in either input have no words. Items with a null ID still
    match but are not listed. The benchmark is broadcast in blocks of up to ``block_bytes`` plus one item.
    """
    result_df = repartition_if_small(docs_df).withColumns(
        {
            "spans": F.lit(None).cast(SPANS_TYPE),
            "item_ids": F.lit(None).cast("array<string>"),
        }
    )
    checkpoints, ngrams_broadcast = [], None
    for block in _iter_benchmark_blocks(benchmark_df, block_bytes):
        if ngrams_broadcast is not None:
            result_df = stored(result_df)
            ngrams_broadcast.destroy()
            release(*checkpoints)
            checkpoints = [result_df]
        ngrams_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            _build_benchmark_ngrams(block, window)
        )
        search_udf = sliced_udf(
            partial(_search_shard, ngrams_broadcast), _RESULT_TYPE, SHARD_BYTES
        )
        result_df = expand_struct(
            result_df, search_udf(F.col("text").cast("binary"), "spans", "item_ids")
        )

    threshold = Fraction(min_share).limit_denominator()
    meets_threshold = (
        F.col("n_hit") * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return result_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "clean_text": F.coalesce("clean_text", "text"),
            "contaminated": (F.col("n_hit") > 0) & meets_threshold,
        }
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in size-bounded blocks. An empty benchmark yields one empty block."""
    item_size = (
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 16
    )
    items_df = (
        benchmark_df.select(
            F.col("item_id").cast("string"), F.col("text").cast("binary")
        )
        .filter("text IS NOT NULL")
        .withColumn("size", item_size.cast("bigint"))
    )
    block_dfs = [items_df]
    if (items_df.agg(F.sum("size")).first()[0] or 0) > block_bytes:
        cumulative_df = with_running_total(
            items_df.distinct(), ["item_id", "text"], "size", "reach"
        )
        items_df = stored(
            cumulative_df.withColumn(
                "block", F.expr(f"(reach - size) div {block_bytes}")
            )
        )
        block_dfs = [
            items_df.filter(F.col("block") == row.block)
            for row in items_df.select("block").distinct().collect()
        ]
    for block_df in block_dfs:
        table = block_df.select("item_id", "text").toArrow()
        yield pa.record_batch(
            {name: table[name].combine_chunks() for name in table.column_names}
        )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[WordBoundaries, pa.DictionaryArray]:
    words = WordBoundaries.of(RaggedArray.of_texts(texts), NON_PUNCTUATION_TABLE)
    return words, words.spelled().ascii_lower().to_binary().dictionary_encode()


def _build_benchmark_ngrams(items: pa.RecordBatch, window: int) -> dict:
    """Dictionary-encode the items' words and record the start, length and item index of each n-gram."""
    words, encoded = _dictionary_encode_words(items["text"])
    lengths = np.minimum(words.counts, window)
    ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    return {
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy(),
        "starts": concat_ranges(words.offsets[:-1], ngram_counts).astype(np.int32),
        "lengths": np.repeat(lengths, ngram_counts).astype(np.int32),
        "items": np.repeat(np.arange(len(items), dtype=np.int32), ngram_counts),
        "item_ids": items["item_id"],
    }


def _search_shard(
    broadcast: Broadcast, texts: pa.Array, old_spans: pa.Array, old_items: pa.Array
) -> pa.StructArray:
    """Search a shard for one benchmark block's n-grams and merge the matches with those of earlier blocks."""
    (words, encoded), ngrams, n_docs = (
        _dictionary_encode_words(texts),
        broadcast.value,
        len(texts),
    )
    shard = RaggedArray(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD,
            words.offsets[1:],
            _END_OF_DOCUMENT,
        ),
        words.offsets + np.arange(n_docs + 1),
    )
    index = FmIndex(shard.values)

    shard_word_ids = (
        pc.add(pc.index_in(ngrams["vocabulary"], encoded.dictionary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    matched_ngrams, low, high = index.search(
        shard_word_ids[ngrams["words"]], ngrams["starts"], ngrams["lengths"]
    )
    # Identical n-grams from different items share a suffix array range, so locate each range only once.
    lengths = ngrams["lengths"][matched_ngrams]
    _, unique_indices, ngram_match_ids = np.unique(
        low << 32 | lengths, return_index=True, return_inverse=True
    )
    n_occurrences = (high - low)[unique_indices]
    positions = index.locate(concat_ranges(low[unique_indices], n_occurrences))
    match_ids = np.repeat(np.arange(len(unique_indices)), n_occurrences)
    rows = shard.rows_at(positions)
    starts = positions - shard.offsets[rows]

    old_starts = RaggedArray.of_lists(old_spans, "start")
    spans = Spans.union_of(
        np.append(rows, old_starts.row_numbers()),
        np.append(starts, old_starts.values),
        np.append(
            starts + lengths[unique_indices][match_ids],
            RaggedArray.of_lists(old_spans, "stop").values,
        ),
    )
    item_rows, item_indices = _join_rows_to_items(
        rows, match_ids, ngram_match_ids, ngrams["items"][matched_ngrams]
    )
    item_rows = np.append(item_rows, pc.list_parent_indices(old_items).to_numpy())
    item_ids = pa.concat_arrays(
        [ngrams["item_ids"].take(item_indices), old_items.flatten()]
    ).take(np.argsort(item_rows))
    n_hit = spans.totals(n_docs)
    return make_struct_array(
        n_words=words.counts,
        n_hit=n_hit,
        spans=spans.to_lists(n_docs),
        item_ids=make_list_array(
            lengths_to_offsets(np.bincount(item_rows, minlength=n_docs)), item_ids
        ),
        clean_text=pc.if_else(n_hit > 0, words.texts_without(spans), None),
    )


def _join_rows_to_items(
    rows: np.ndarray,
    match_ids: np.ndarray,
    item_match_ids: np.ndarray,
    item_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join rows to items on match ID and return the distinct (row, item) pairs."""
    (rows, match_ids), (item_match_ids, item_indices) = _distinct_pairs(
        rows, match_ids
    ), _distinct_pairs(item_match_ids, item_indices)
    starts = np.searchsorted(item_match_ids, match_ids)
    counts = np.searchsorted(item_match_ids, match_ids, "right") - starts
    return _distinct_pairs(
        np.repeat(rows, counts), item_indices[concat_ranges(starts, counts)]
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left.astype(np.int64) << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF
