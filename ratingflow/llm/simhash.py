"""SimHash near-deduplication (Charikar 2002) with pivot-based candidate filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between
their distances to any reference fingerprint (pivot). A candidate pair is pruned as soon as this lower bound
exceeds the threshold, and the exact distance is computed only for the remaining pairs.

Pivot distances also determine the partitioning. The bits are split into ``max_distance + 1`` zones, so a
near-duplicate pair matches exactly in at least one zone and has identical pivot distances within it.
Fingerprints with identical distances in a zone form a cell. Oversized cells, whether caused by a large corpus
or by one large near-duplicate group, are split recursively on the bits that still vary within them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    RaggedArray,
    WordBoundaries,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    slice_by_budget,
    rebatch_by_key,
)
from ratingflow.llm.frames import deduplicate_by_id, sliced_udf, stored
from ratingflow.operators.graph import connected_components
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.scratch import release
from ratingflow.scaling.sizing import repartition_if_small

SHINGLE_SEED = 42
# Hadamard matrix rows: any two differ in 32 bits, and the distances to all of them uniquely identify a fingerprint.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() & 1) << bit for bit in range(64))
        for row in range(64)
    ],
    np.uint64,
)
PIVOTS_PER_TEST = 8
PAIRS_PER_STEP = 1 << 18


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, including duplicates.
    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", 1 << 18
    )(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the near-duplicate group.

    Groups are the connected components of near-duplicate pairs. Texts with no words share fingerprint 0 and
    so fall in one group. Rows with a null id are dropped; for duplicate ids, the lexicographically greatest
    text is used. Other columns are ignored. ``max_cell_rows`` limits how many fingerprints are compared
    pairwise in one cell and does not affect the result.
    """
    texts = repartition_if_small(deduplicate_by_id(docs.select("doc_id", "text")))
    fingerprints = stored(
        texts.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    return fingerprint_groups(fingerprints, max_distance, max_cell_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``, preserving all columns."""
    canonical_docs = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    canonical_ids = stored(canonical_docs.select("doc_id")).hint("shuffle_hash")
    docs = deduplicate_by_id(docs)
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )


def fingerprint_groups(
    fingerprints: DataFrame, max_distance: int = 3, max_cell_rows: int = 512
) -> DataFrame:
    """Add ``component_id`` to rows with a unique ``doc_id`` and a ``fingerprint``.

    Fingerprints are deduplicated before the search.
    """
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("bigint").alias("node")
        )
    )
    components = connected_components(
        stored(
            _find_near_duplicate_edges(nodes, max_distance, max_cell_rows).distinct()
        )
    )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node")
    )
    labeled = skew_join(
        fingerprints,
        stored(labels.toDF("fingerprint", "component_id")),
        "fingerprint",
        "inner",
    )
    return labeled.select("doc_id", "fingerprint", "component_id")


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Return (``low``, ``high``) edges with the same connected components as the full near-duplicate graph.

    Each split multiplies the row count, so a level's cells are released once the next level is written.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    # Any cell above this size has enough varying bits to assign at least one to each zone.
    split_threshold = max(max_cell_rows, 1 << max_distance)
    split_cells = partial(_split_cells, n_zones=max_distance + 1)
    search_cells = partial(_search_cells, max_distance=max_distance)
    pending = nodes.selectExpr("*", "0L AS cell", "-1L AS varying")
    edge_dfs = []
    previous_level_dfs = []
    while True:
        cells = stored(
            pending.mapInArrow(
                split_cells, "node bigint, fingerprint bigint, cell bigint"
            )
        )
        release(*previous_level_dfs)
        oversized_cells = stored(
            cells.groupBy("cell")
            .agg(
                F.count("*").alias("n_rows"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(F.col("n_rows") > split_threshold)
            .select("cell", "varying")
            .hint("rebalance")
        )
        leaf_cells = (
            skew_join(cells, oversized_cells, "cell", "left_anti")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        edge_dfs.append(
            stored(leaf_cells.mapInArrow(search_cells, "low bigint, high bigint"))
        )
        if oversized_cells.isEmpty():
            release(cells, oversized_cells)
            return reduce(DataFrame.union, edge_dfs)
        pending = skew_join(cells, oversized_cells, "cell", "inner")
        previous_level_dfs = [cells, oversized_cells]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBoundaries.of(RaggedArray.of_texts(texts).ascii_lower())
    normalized, offsets = words.single_spaced()
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    slices = map(
        slice,
        memoryview(offsets[starts]),
        memoryview(offsets[starts + np.repeat(shingle_sizes, n_shingles)] - 1),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(normalized.__getitem__, slices),
        repeat(SHINGLE_SEED),
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    # Per-byte histograms take 8 passes, whereas counting each bit would take 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        for column in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _pivot_distances(
    fingerprints: np.ndarray, zone_masks: np.ndarray | None = None
) -> np.ndarray:
    """Return the Hamming distance from each fingerprint to each pivot, optionally restricted by ``zone_masks``."""
    diff_bits = fingerprints[:, None] ^ PIVOTS
    return np.bitwise_count(
        diff_bits if zone_masks is None else diff_bits & zone_masks[:, None]
    ).view(np.int8)


def _split_cells(
    batches: Iterator[pa.RecordBatch], n_zones: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        varying = (
            batch["varying"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
        )
        is_varying = np.unpackbits(varying, axis=1, bitorder="little")
        bit_to_zone = is_varying.cumsum(axis=1, dtype=np.uint8) % n_zones
        for zone in range(n_zones):
            masks = (
                np.packbits(
                    is_varying & (bit_to_zone == zone), axis=1, bitorder="little"
                )
                .view("<u8")
                .ravel()
            )
            seeds = (
                batch["cell"].to_numpy().astype(np.uint64) + np.uint64(zone)
            ).tolist()
            cell_ids = np.fromiter(
                map(
                    xxhash.xxh3_64_intdigest,
                    _pivot_distances(fingerprints, masks),
                    seeds,
                ),
                np.uint64,
            )
            yield batch.select(["node", "fingerprint"]).append_column(
                "cell", pa.array(cell_ids.view(np.int64))
            )


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node in its local component, so dense cells emit at most one edge per row."""
    for batch in rebatch_by_key(batches, "cell"):
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for left, right in _find_near_pairs(
            batch["cell"].to_numpy(), fingerprints, max_distance
        ):
            roots = _union_components(roots, node_indices[left], node_indices[right])
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"low": nodes[roots[is_non_root]], "high": nodes[is_non_root]}
        )


def _find_near_pairs(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows that share a cell and are within ``max_distance`` of each other.

    Candidates come from a sorted sweep over distances to the first pivot. They are then pruned using the
    remaining pivots and verified by exact Hamming distance.
    """
    distances = _pivot_distances(fingerprints)
    sort_keys = np.cumsum(run_start_mask(cell_ids)) * 128 + distances[:, 0]
    order = np.argsort(sort_keys)
    window_starts = np.arange(1, len(order) + 1)
    n_candidates = (
        np.searchsorted(sort_keys[order], sort_keys[order] + max_distance, "right")
        - window_starts
    )
    for rows in slice_by_budget(lengths_to_offsets(n_candidates), PAIRS_PER_STEP):
        left = np.repeat(order[rows], n_candidates[rows])
        right = order[concat_ranges(window_starts[rows], n_candidates[rows])]
        for distance_block in np.hsplit(distances, len(PIVOTS) // PIVOTS_PER_TEST):
            is_candidate = (
                np.abs(distance_block[left] - distance_block[right]).max(axis=1)
                <= max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the pairs and return the updated ``roots``, the smallest node in each node's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
