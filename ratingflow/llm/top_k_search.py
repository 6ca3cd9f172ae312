"""Exact top-k search by inner product, with the no-random-access algorithm (Fagin, Lotem and Naor 2001).

The queries and corpus are partitioned into blocks of bounded size, and each pair of blocks (a tile) is
searched within one task. Each dimension is a sorted list, scanned from both ends because query weights
may have either sign. Unread values lie between the last values read from each end, which gives lower and
upper bounds on each row's score. A query stops early once no row outside its top k has an upper bound
reaching its k-th lower bound. Only the top rows are then scored exactly, and the tiles' results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ratingflow.llm.batches import RaggedArray
from ratingflow.llm.frames import deduplicate_by_id, stored
from ratingflow.scaling.ranking import top_k

SCORES_PER_STEP = 1 << 20
MAX_TASKS = 1 << 16
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, non-finite or overflows 64 bits."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale)),
    )


def top_k_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of up to ``k`` top-scoring corpus rows per query.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller ``vec_id``, and ``exclude_self`` prevents a query from matching its own id. Shorter vectors are
    zero-padded. Rows are dropped if their id, vector or any component is null, or if the vector's squared
    norm overflows 64 bits. For duplicate ids, the vector that sorts last is used.
    ``block_rows`` does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = _usable(queries), _usable(corpus)
    n_query_blocks, n_corpus_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, corpus)
    )

    def group_by_tile(
        df: DataFrame,
        n_blocks: int,
        stride: int,
        n_other_blocks: int,
        other_stride: int,
    ) -> GroupedData:
        first_tile = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) * stride
        tile = F.explode(
            F.sequence(
                first_tile,
                first_tile + (n_other_blocks - 1) * other_stride,
                F.lit(other_stride),
            )
        )
        # Tiles are small but compute-heavy, so the partition count must not be derived from their size in bytes.
        return (
            df.withColumn("tile", tile)
            .repartition(min(2 * n_blocks * n_other_blocks, MAX_TASKS), "tile")
            .groupBy("tile")
        )

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, corpus_block, k, exclude_self)

    matches = (
        group_by_tile(queries, n_query_blocks, n_corpus_blocks, n_corpus_blocks, 1)
        .cogroup(
            group_by_tile(corpus, n_corpus_blocks, 1, n_query_blocks, n_corpus_blocks)
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    return top_k(matches, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


class SortedLists:
    """Per-dimension sorted lists for a block of vectors, scanned incrementally to bound each value."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def rounds(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan two thirds of the unread entries per round and yield lower and upper bounds for every value."""
        n = len(self._rows)
        seen = np.zeros_like(self._values)
        is_seen = np.zeros(self._values.shape, bool)
        depth = 0
        while 2 * depth < n:
            next_depth = depth + math.ceil((n - 2 * depth) / 3)
            for entries in (slice(depth, next_depth), slice(n - next_depth, n - depth)):
                np.put_along_axis(
                    seen, self._rows[entries], self._values[entries], axis=0
                )
                np.put_along_axis(is_seen, self._rows[entries], True, axis=0)
            depth = next_depth
            yield np.where(is_seen, seen, self._values[depth - 1]), np.where(
                is_seen, seen, self._values[n - depth]
            )


def find_top_k_rows(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` row indices (unordered) and the number of rounds it took to find them.

    Score bounds are multiplied by the row count and the row index is subtracted, so ties go to the lowest index.
    """
    n = len(vectors)
    weights = n * np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    weights = np.hstack([weights, np.full((len(queries), 1), -1, weights.dtype)])
    row_indices = np.arange(n).astype(vectors.dtype)[:, None]
    top_indices = np.zeros((len(queries), k), np.int64)
    n_rounds = np.zeros(len(queries), np.int64)
    for round_number, (min_values, max_values) in enumerate(
        SortedLists(vectors).rounds(), 1
    ):
        worst_case = np.hstack([min_values, max_values, row_indices]).T
        best_case = np.hstack([max_values, min_values, row_indices]).T
        active_queries = np.flatnonzero(n_rounds == 0)
        for query_indices in np.array_split(
            active_queries, math.ceil(len(active_queries) * n / SCORES_PER_STEP)
        ):
            lower_bounds = weights[query_indices] @ worst_case
            lower_bounds.partition(n - k, axis=1)
            is_candidate = (
                weights[query_indices] @ best_case >= lower_bounds[:, n - k, None]
            )
            is_resolved = np.count_nonzero(is_candidate, axis=1) == k
            top_indices[query_indices[is_resolved]] = np.nonzero(
                is_candidate[is_resolved]
            )[1].reshape(-1, k)
            n_rounds[query_indices[is_resolved]] = round_number
        if n_rounds.all():
            break
    return top_indices, n_rounds


def _usable(vectors: DataFrame) -> DataFrame:
    vectors = stored(
        vectors.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
        )
    )
    squared_norm = F.aggregate(
        "vector",
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return deduplicate_by_id(vectors, "vec_id", "vector").filter(
        squared_norm.isNotNull()
    )


def _search_tile(
    queries: pa.Table, corpus: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(queries) or not len(corpus):
        return _MATCH_SCHEMA.empty_table()
    corpus = corpus.sort_by("vec_id")
    ragged_arrays = [
        RaggedArray.of_lists(table["vector"].combine_chunks())
        for table in (queries, corpus)
    ]
    n_dims = max(1, *(int(array.lengths.max()) for array in ragged_arrays))
    weights, vectors = (_pad_vectors(array, n_dims) for array in ragged_arrays)
    # Doubles multiply fastest and are exact up to 2^53; fall back to Python integers beyond that.
    max_magnitude = (
        int(np.abs(weights).max()) * int(np.abs(vectors).max()) * n_dims + 1
    ) * len(corpus)
    exact_dtype = float if max_magnitude < 1 << 53 else object
    top_indices, _ = find_top_k_rows(
        weights.astype(exact_dtype),
        vectors.astype(exact_dtype),
        min(k + exclude_self, len(corpus)),
    )

    scores = np.stack(
        [
            np.einsum("qd,qd->q", weights, vectors[row_indices])
            for row_indices in top_indices.T
        ],
        axis=1,
    ).ravel()
    query_ids = np.repeat(queries["vec_id"].to_numpy(), top_indices.shape[1])
    vec_ids = corpus["vec_id"].to_numpy()[top_indices.ravel()]
    keep_mask = (query_ids != vec_ids) | (not exclude_self)
    return pa.table(
        [query_ids[keep_mask], vec_ids[keep_mask], scores[keep_mask]],
        schema=_MATCH_SCHEMA,
    )


def _pad_vectors(vectors: RaggedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.lengths[:, None]] = vectors.values
    return matrix
