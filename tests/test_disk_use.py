"""Tests that large jobs limit peak disk usage by running steps sequentially and cleaning up after each one."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from ratingflow.operators.similarity import FilterSettings
from ratingflow.plans import collaborative
from ratingflow.plans.features import fit_feature_builder
from ratingflow.plans.training import load_or_fit, materialize_feature_tables
from ratingflow.scaling import scratch
from ratingflow.scaling.sizing import create_small_df
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import publish
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import write_tables
from tests.test_shuffle_volume import list_shuffle_files, size_of

N_USERS, N_BUSINESSES = 3000, 24


@pytest.fixture(scope="module")
def many_users(tmp_path_factory) -> str:
    """Write a synthetic dataset with few businesses and many users, three of whom have longer rating histories."""
    rng = random.Random(5)

    def generate_ratings(n_per_user: int, n_users: int = N_USERS) -> list[tuple]:
        pairs = (
            (user, business)
            for user in range(n_users)
            for business in rng.sample(range(N_BUSINESSES), n_per_user)
        )
        rows = [
            (f"u{user}", f"b{business:02}", str(rng.randint(0, 5)))
            for user, business in pairs
        ]
        return rng.sample(rows, len(rows))

    return write_tables(
        tmp_path_factory.mktemp("users"),
        ratings_train=generate_ratings(8) + generate_ratings(6, 3),
        ratings_val=generate_ratings(6),
        user_profiles=[
            (i, f"u{i}", rng.uniform(1, 5), i, 1, 2, 3, 4) for i in range(1, N_USERS)
        ],
        business_profiles=[
            (i, f"b{i:02}", i % 9 / 2, i, 1, "Restaurants", [])
            for i in range(1, N_BUSINESSES)
        ],
    )


@pytest.fixture
def share_on_disk_in_turns(spark, many_users, monkeypatch):
    """Return a function that computes a job's batched-to-unbatched ratio of peak shuffle bytes per write.

    The function also asserts that both runs produce the same rows.
    """
    shuffle_sizes = []

    @contextmanager
    def track_shuffle_bytes(_):
        existing_files = list_shuffle_files(spark)
        yield
        shuffle_sizes.append(
            sum(map(size_of, list_shuffle_files(spark) - existing_files))
        )

    def measure_shuffle_ratio(job, broadcast_bytes: int = 1 << 20, **options) -> float:
        def run(bytes_per_batch: int) -> tuple[list[tuple], int]:
            session = spark.newSession()
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
            session.conf.set("spark.sql.shuffle.partitions", "3")
            session.conf.set("spark.ratingflow.bytesPerTurn", bytes_per_batch)
            shuffle_sizes.clear()
            return collect_rows(
                scratch.materialize(job(session, many_users, **options))
            ), max(shuffle_sizes)

        (expected, unbatched_peak), (actual, batched_peak) = run(1 << 30), run(1)
        assert_same_rows(actual, expected)
        return batched_peak / unbatched_peak

    monkeypatch.setattr(scratch, "dropping_shuffles", track_shuffle_bytes)
    return measure_shuffle_ratio


def test_feature_join_is_batched_by_user(share_on_disk_in_turns):
    def build_training_table(session, data_dir):
        data = DataFolder(session, data_dir)
        return materialize_feature_tables(fit_feature_builder(data), data.train())[0]

    assert share_on_disk_in_turns(build_training_table, broadcast_bytes=-1) < 0.6


def count_started_branches(monkeypatch, module, branch_names: list[str], job) -> int:
    """Patch each branch to raise on entry, run the job and return how many branches started."""
    interrupt_mock = Mock(side_effect=InterruptedError("stopped for the test"))
    for branch_name in branch_names:
        monkeypatch.setattr(module, branch_name, interrupt_mock)
    with pytest.raises(InterruptedError):
        job()
    return len(interrupt_mock.call_args_list)


def test_fitting_default_model_cleans_up_scratch_tables(spark, small_data):
    data = DataFolder(spark, small_data)
    feature_builder = fit_feature_builder(data)
    with scratch.scratch_scope(spark):
        model = load_or_fit(data, feature_builder, None)
        assert not list(
            Path(urlparse(scratch.new_scratch_path(spark)).path).parent.rglob(
                "*.parquet"
            )
        )
    assert model.rmse(feature_builder.labeled(data.validation())) > 0


@pytest.fixture(scope="module")
def all_linked(spark, tmp_path_factory) -> dict:
    rng = random.Random(6)
    output_dir = str(tmp_path_factory.mktemp("links"))
    similarities = [
        (f"b{a:02}", f"b{b:02}", 40, rng.randint(2, 7) / 8)
        for b in range(N_BUSINESSES)
        for a in range(b)
    ]
    schema = "business_a string, business_b string, n_co bigint, similarity double"
    publish(
        create_small_df(spark, similarities, schema).coalesce(1),
        output_dir,
        "similarities",
    )
    return {"similarities_path": output_dir, "settings": FilterSettings(hub_rows=10)}


def test_neighbor_search_is_batched_by_user(share_on_disk_in_turns, all_linked):
    assert (
        share_on_disk_in_turns(collaborative.prediction_neighbors, **all_linked) < 0.6
    )
