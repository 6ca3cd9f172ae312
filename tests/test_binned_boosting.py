"""Tests that trees fitted on blocks of binned rows match those fitted by MLlib."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor

from ratingflow.functions import binned_rows
from ratingflow.models import binned_boosting, boosting
from ratingflow.models.boosting import RatingModel, TreeSettings
from ratingflow.operators.features import LABEL
from ratingflow.scaling.sizing import create_small_df

FEATURE_NAMES = ["smooth", "long_tailed", "flag", "constant", "twin"]


@pytest.fixture(scope="module")
def table(spark):
    """Return a training table small enough that bin boundaries are computed from all rows, without sampling."""
    rng = random.Random(4)
    samples = [
        (rng.gauss(0, 1), int(rng.paretovariate(0.7)) - 1, rng.random() < 0.3)
        for _ in range(4000)
    ]
    rows = [
        (x, y, z, 7, y, x + min(y, 5) * z + rng.gauss(0, 0.1)) for x, y, z in samples
    ]
    schema = f"smooth double, long_tailed bigint, flag boolean, constant int, twin bigint, {LABEL} double"
    return create_small_df(spark, rows, schema).coalesce(2)


def fit_as_large_table(monkeypatch, train_df, settings: TreeSettings) -> RatingModel:
    monkeypatch.setattr(boosting, "MAX_CACHED_ROWS", 100)
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *_: pytest.fail("A large table went into MLlib's cache"),
    )
    return RatingModel.fit(train_df, settings, FEATURE_NAMES)


def test_seed_determines_row_and_column_sampling(table, monkeypatch):
    settings = TreeSettings(row_share=0.5, column_share=0.8, n_trees=2, max_depth=2)
    rmse, same_seed_rmse, other_seed_rmse = (
        fit_as_large_table(monkeypatch, table, replace(settings, seed=seed)).rmse(table)
        for seed in (1, 1, 2)
    )
    assert rmse == pytest.approx(same_seed_rmse)
    assert rmse != pytest.approx(other_seed_rmse)


def generate_random_block(
    n_features: int,
) -> tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]:
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 32, (n_features, 3000), np.uint8)
    residuals = rng.normal(size=3000)
    return (
        bins,
        residuals,
        [
            pa.record_batch(
                {"bins": [bins.tobytes()], "residuals": [residuals.tobytes()]}
            )
        ],
    )


@pytest.mark.parametrize("shared_cells", [0, 1 << 15])
@pytest.mark.parametrize("n_features", [1, 4, 5])
def test_shared_histogram_preserves_per_feature_sums(
    monkeypatch, n_features, shared_cells
):
    monkeypatch.setattr(binned_rows, "MAX_SHARED_CELLS", shared_cells)
    bins, residuals, blocks = generate_random_block(n_features)
    (sums,) = binned_rows.bin_totals([], [(0, 0, 9)], n_features, 1.0, [0], blocks)
    cells = (
        (3 * np.arange(n_features)[:, None] + 1 + (bins[0] > 9)) * 32 + bins
    ).ravel()
    nonempty_cells, counts = np.unique(cells, return_counts=True)
    assert (sums["cell"].to_pylist(), sums["n"].to_pylist()) == (
        nonempty_cells.tolist(),
        counts.tolist(),
    )
    assert sums["total"].to_numpy() == pytest.approx(
        np.bincount(cells, np.tile(residuals, n_features))[nonempty_cells]
    )


def test_scan_of_many_small_files_uses_one_task_per_core(spark, table, monkeypatch):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_grow = binned_boosting._grow
    task_counts = []

    def grow_spy(blocks_df, *args):
        task_counts.append(blocks_df.rdd.getNumPartitions())
        return original_grow(blocks_df, *args)

    monkeypatch.setattr(binned_boosting, "_grow", grow_spy)
    repartitioned_df = session.createDataFrame(table.toArrow()).repartition(2 * n_cores)
    fit_as_large_table(
        monkeypatch, repartitioned_df, TreeSettings(n_trees=1, max_depth=1)
    )
    assert task_counts == [n_cores]


def test_residual_updates_are_batched_for_small_trees():
    bins, residuals, blocks = generate_random_block(3)
    steps = [([(0, i % 3, i)], np.array([0, i, 1 / (i + 1)])) for i in range(20)]
    assert [len(trees) for trees, _ in binned_rows.merge_boosting_steps(steps)] == [
        9,
        9,
        2,
    ]
    (block,) = binned_rows.after_steps(steps, blocks)
    predictions = sum(np.where(bins[i % 3] <= i, i, 1 / (i + 1)) for i in range(20))
    assert np.frombuffer(block["residuals"][0].as_py()) == pytest.approx(
        residuals - predictions
    )
