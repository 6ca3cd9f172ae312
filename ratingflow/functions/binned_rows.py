"""Executor-side kernels for histogram-based gradient boosting on blocks of training rows.

A block holds ``bins`` (one byte per feature and row) and the rows' ``residuals``. A tree is a list of splits,
each a tuple of (node, feature, last bin of the left child). Split ``k`` creates nodes ``2k + 1`` and ``2k + 2``.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32
BATCHES_PER_BLOCK = 4
# A histogram or lookup table of this size fits in the CPU cache.
MAX_SHARED_CELLS = 1 << 15
BLOCK_SCHEMA = "bins binary, residuals binary"
HISTOGRAM_SCHEMA = "cell bigint, n bigint, total double"

Batches = Iterable[pa.RecordBatch]
Splits = Sequence[tuple[int, int, int]]
# Trees not yet applied to the stored residuals, each with the per-node values to subtract.
Steps = Sequence[tuple[Splits, np.ndarray]]


def in_blocks(
    thresholds: Sequence[np.ndarray], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Bin the feature columns and pack the rows into blocks. The label must be the last column."""
    for chunk in batched(filter(len, batches), BATCHES_PER_BLOCK):
        columns = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError("Features and labels must be finite and not null")
        bins = [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(thresholds, columns)
        ]
        yield _pack_block(np.array(bins, np.uint8), columns[-1])


def after_steps(steps: Steps, blocks: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the blocks with the pending boosting steps subtracted from their residuals."""
    for bins, residuals in _unpack_blocks(blocks, steps):
        yield _pack_block(bins, residuals)


def bin_totals(
    steps: Steps,
    splits: Splits,
    n_features: int,
    row_share: float,
    seed: Sequence[int],
    blocks: Batches,
) -> Iterator[pa.RecordBatch]:
    """Compute the row count and residual sum for each ``cell``, a flattened (feature, node, bin) index.

    Histogram accumulation dominates training time, so counts and residuals are added in one pass as the imaginary
    and real parts of a complex number. For small trees, two features share a joint histogram, marginalized afterwards.
    """
    n_nodes = 2 * len(splits) + 1
    feature_groups = list(
        batched(
            range(n_features), 2 if n_nodes * MAX_BINS**2 <= MAX_SHARED_CELLS else 1
        )
    )
    histograms = [
        np.zeros((n_nodes, *[MAX_BINS] * len(features)), complex)
        for features in feature_groups
    ]
    for bins, residuals in _unpack_blocks(blocks, steps):
        if row_share < 1:
            sample_mask = (
                np.random.default_rng([*seed, zlib.crc32(bins)]).random(len(residuals))
                < row_share
            )
            bins = bins.compress(sample_mask, axis=1)
            residuals = residuals[sample_mask]
        nodes = _assign_leaves(splits, bins).astype(
            np.min_scalar_type(histograms[0].size - 1)
        )
        weights = residuals + 1j
        for features, histogram in zip(feature_groups, histograms, strict=True):
            cells = nodes
            for feature in features:
                cells = cells * MAX_BINS + bins[feature]
            np.add.at(histogram.ravel(), cells.astype(np.intp), weights)
    sums = np.ravel(
        [
            marginal
            for histogram in histograms
            for marginal in _marginal_histograms(histogram)
        ]
    )
    nonempty = np.flatnonzero(sums.imag)
    yield pa.record_batch(
        {
            "cell": nonempty,
            "n": sums.imag[nonempty].astype(np.int64),
            "total": sums.real[nonempty],
        }
    )


def _marginal_histograms(table: np.ndarray) -> list[np.ndarray]:
    """Return the (node, bin) marginal for each feature of a one- or two-feature histogram."""
    return [table] if table.ndim == 2 else [table.sum(axis=2), table.sum(axis=1)]


def _assign_leaves(splits: Splits, bins: np.ndarray) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for k, (node, feature, split_bin) in enumerate(splits):
        goes_right = (
            (bins[feature] > split_bin).view(np.uint8).astype(nodes.dtype, copy=False)
        )
        nodes += (nodes == node).view(np.uint8) * (goes_right + (2 * k + 1 - node))
    return nodes


def merge_boosting_steps(steps: Steps) -> list[tuple[list[Splits], np.ndarray]]:
    """Group consecutive small trees and sum their values per node combination, so a row needs one lookup per group."""
    groups = []
    for splits, node_values in steps:
        if groups and groups[-1][1].size * len(node_values) <= MAX_SHARED_CELLS:
            groups[-1] = [*groups[-1][0], splits], np.add.outer(
                groups[-1][1], node_values
            ).ravel()
        else:
            groups.append(([splits], node_values))
    return groups


def _unpack_blocks(
    blocks: Batches, steps: Steps
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    merged_steps = merge_boosting_steps(steps)
    for batch in blocks:
        for packed_bins, packed_residuals in zip(
            batch["bins"], batch["residuals"], strict=True
        ):
            residuals = np.frombuffer(packed_residuals.as_buffer()).copy()
            bins = np.frombuffer(packed_bins.as_buffer(), np.uint8).reshape(
                -1, len(residuals)
            )
            for trees, lookup_table in merged_steps:
                indices = np.zeros(len(residuals), np.uint16)
                for splits in trees:
                    indices = indices * (2 * len(splits) + 1) + _assign_leaves(
                        splits, bins
                    )
                residuals -= lookup_table.take(indices)
            yield bins, residuals


def _pack_block(bins: np.ndarray, residuals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"bins": [bins.tobytes()], "residuals": [residuals.tobytes()]}
    )
