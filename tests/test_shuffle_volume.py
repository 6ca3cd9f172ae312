"""Tests that jobs which fan out or iterate over ratings do not repeatedly shuffle their string IDs."""

import random
import time
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from ratingflow.operators.features import FeatureBuilder
from ratingflow.operators.graph import pagerank
from ratingflow.operators.histories import deduplicate_ratings
from ratingflow.operators.similarity import FilterSettings, pearson_similarities
from ratingflow.operators.user_neighbors import get_eligible_user_ratings
from ratingflow.plans import collaborative, deliveries, merging, similarities
from ratingflow.plans.training import materialize_feature_tables
from ratingflow.scaling import scratch
from ratingflow.scaling.numbering import Numbering
from ratingflow.scaling.pairs import split_hubs
from ratingflow.scaling.ranking import top_k
from ratingflow.scaling.sizing import input_bytes, create_small_df
from ratingflow.scaling.threads import run_concurrently
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import publish
from ratingflow.streaming.ratings import stream_similarity_updates
from tests.comparing import get_query_plan
from tests.samples import timestamp_at, create_input_df, create_ratings_df, write_tables

ID_BYTES, N_USERS, HISTORY = 4000, 200, 25
LOW_SUPPORT_KWARGS = {"settings": FilterSettings(min_co_ratings=3)}


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def size_of(file: Path) -> int:
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0


@pytest.fixture(scope="module")
def long_ids(tmp_path_factory) -> str:
    """Write ratings with synthetic IDs long enough to dominate the shuffle size."""
    rng = random.Random(1)
    users, businesses = (
        [rng.randbytes(ID_BYTES // 2).hex() for _ in range(N_USERS)] for _ in range(2)
    )
    rows = [
        (user, business, str(rng.randint(1, 5)))
        for user in users
        for business in rng.sample(businesses, HISTORY)
    ]
    rng.shuffle(rows)
    return write_tables(
        tmp_path_factory.mktemp("ids"),
        ratings_train=rows,
        ratings_val=rows[:50],
        rating_lines=[],
    )


@pytest.fixture
def times_shuffled(spark, long_ids, monkeypatch):
    """Run a job with broadcast joins disabled and return the ratio of shuffle bytes to the ratings' ID bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    # Disable shuffle cleanup so the files can be measured after the job.
    session.conf.set("unused.setting", "false")
    monkeypatch.setattr(scratch, "SHUFFLE_CLEANUP", "unused.setting", raising=False)

    def measure_shuffle_ratio(job, **options) -> float:
        existing_files = list_shuffle_files(spark)
        assert job(session, long_ids, **options).collect()
        return sum(map(size_of, list_shuffle_files(spark) - existing_files)) / (
            N_USERS * HISTORY * 2 * ID_BYTES
        )

    return measure_shuffle_ratio


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (
            similarities.business_similarities,
            {"settings": FilterSettings(min_co_ratings=8)},
        ),
        (collaborative.cf_cross_validation, LOW_SUPPORT_KWARGS),
        (collaborative.cf_parameter_sweep, {"min_co_ratings": (3, 4)}),
        (
            similarities.user_similarities,
            {"settings": FilterSettings(min_co_ratings=8)},
        ),
        (similarities.co_rating_support_histogram, {}),
        (
            similarities.approx_similarities,
            {"thinning": 3, "settings": FilterSettings(min_co_ratings=5)},
        ),
        (similarities.dense_rating_core, {"min_business_links": 18}),
        (collaborative.bias_baseline, {}),
    ],
)
def test_rating_ids_are_shuffled_less_than_twice(times_shuffled, job, options):
    assert times_shuffled(job, **options) < 2


def test_building_similarity_state_shuffles_ids_less_than_three_times(times_shuffled):
    assert (
        times_shuffled(
            merging.refresh_similarities, settings=FilterSettings(min_co_ratings=8)
        )
        < 3
    )


def test_concurrent_writes_clean_up_shuffle_files_and_restore_config(spark, tmp_path):
    df = spark.range(10_000).repartition(3)
    existing_files = list_shuffle_files(spark)
    tables = run_concurrently(
        spark, lambda: scratch.materialize(df), lambda: publish(df, tmp_path, "rows")
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP) == "false"
    assert [table.count() for table in tables] == [10_000, 10_000]


def test_merge_shuffles_unchanged_ratings_only_for_initial_load(
    times_shuffled, long_ids
):
    write_tables(
        Path(long_ids),
        rating_events=[
            (i, f"user {i}", "business", "4", None, None) for i in range(20)
        ],
    )
    baseline_ratio = times_shuffled(
        lambda session, data_dir: deduplicate_ratings(
            DataFolder(session, data_dir).train()
        )
    )
    assert times_shuffled(merging.merge_rating_events) < 1.25 * baseline_ratio


@pytest.fixture
def times_ever_shuffled(spark, times_shuffled):
    """Like ``times_shuffled``, but also count shuffle files that are garbage collected while the job runs."""

    def measure_shuffle_ratio(job) -> float:
        existing_files, sizes, is_done = list_shuffle_files(spark), {}, False
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(times_shuffled, job)
            while not is_done:
                is_done = future in wait([future], 0.1).done
                sizes |= {
                    file: size_of(file)
                    for file in list_shuffle_files(spark)
                    - existing_files
                    - sizes.keys()
                }
        future.result()
        return sum(sizes.values()) / (N_USERS * HISTORY * 2 * ID_BYTES)

    return measure_shuffle_ratio


def test_pearson_similarities_shuffle_few_bytes_per_co_rating(times_ever_shuffled):
    rng = random.Random(2)
    rows = [
        (f"u{u}", f"b{b}", rng.randint(1, 5))
        for u in range(300)
        for b in rng.sample(range(600), 60)
    ]

    def compute_similarities(session, _):
        session.conf.set("spark.sql.shuffle.partitions", "40")
        return pearson_similarities(
            create_ratings_df(session, rows), FilterSettings(min_co_ratings=8)
        )

    shuffle_bytes = (
        times_ever_shuffled(compute_similarities) * N_USERS * HISTORY * 2 * ID_BYTES
    )
    assert shuffle_bytes / (300 * 60 * 59 / 2) < 7


@pytest.fixture(scope="module")
def all_inputs(tmp_path_factory) -> str:
    """Write a synthetic dataset with about as many ratings as ``long_ids`` and a few rows in the other inputs."""
    rng = random.Random(3)
    users, businesses = (
        [rng.randbytes(ID_BYTES // 2).hex() for _ in range(N_USERS)] for _ in range(2)
    )
    rows = [
        (user, business, str(rng.randint(1, 5)))
        for user in users
        for business in rng.sample(businesses, HISTORY)
    ]
    rows += [
        (user, business, str(1 + i % 5))
        for i, user in enumerate(users[:15])
        for business in businesses[:2]
    ]
    rng.shuffle(rows)
    new_ratings = [
        (user, business, "5") for user, business in zip(users[:20], businesses)
    ]
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        ratings_train=rows,
        ratings_val=new_ratings,
        rating_lines=[
            (i, "val-1.csv", ",".join(row)) for i, row in enumerate(new_ratings)
        ],
        rating_events=[
            (i, *row, timestamp_at(1), timestamp_at(1))
            for i, row in enumerate(new_ratings[:5])
        ],
        score_requests=[
            (i, *row[:2], timestamp_at(0)) for i, row in enumerate(new_ratings)
        ],
    )


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (collaborative.cf_error_by_source, 2),
        (collaborative.prediction_neighbors, 2),
        (deliveries.score_named_delivery, 2.5),
        (stream_similarity_updates, 2.5),
    ],
)
def test_end_to_end_jobs_stay_below_shuffle_ratio_limit(
    times_ever_shuffled, all_inputs, job, most
):
    assert (
        times_ever_shuffled(
            lambda session, _: job(session, all_inputs, settings=FilterSettings(9))
        )
        < most
    )


def load_ratings_and_features(session):
    rng = random.Random(4)
    ratings = create_ratings_df(
        session,
        [(f"u{rng.randrange(500)}", f"b{i % 499}", i % 5) for i in range(100_000)],
    )
    users = [
        (i, f"u{i}", rng.uniform(1, 5), *rng.sample(range(1000), 5)) for i in range(500)
    ]
    businesses = [
        (i, f"b{i}", i % 9 / 2, rng.randrange(1000), 1, "Restaurants", [])
        for i in range(499)
    ]
    profiles = create_input_df(session, "user_profiles", users), create_input_df(
        session, "business_profiles", businesses
    )
    return ratings, FeatureBuilder.fit(ratings, *profiles)


def test_materialized_feature_rows_use_about_one_byte_per_feature(at_scale):
    ratings, feature_builder = load_ratings_and_features(at_scale)
    (features_df,) = materialize_feature_tables(feature_builder, ratings)
    assert input_bytes(features_df) / features_df.count() < 14


def test_ranking_feature_rows_by_user_adds_no_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ratings, feature_builder = load_ratings_and_features(session)
    features_df = feature_builder.attach(ratings)
    top_df = top_k(features_df, ["user_id"], ["avg_bus_rating"], 3)
    assert get_query_plan(top_df).count("Exchange") == get_query_plan(
        features_df
    ).count("Exchange")


def test_users_below_min_support_are_filtered_before_shuffle(times_ever_shuffled):
    def load_eligible_ratings(session, data_dir):
        active_ratings = create_ratings_df(
            session,
            [(f"u{u}", f"b{b}", 3) for u in range(3) for b in range(HISTORY + 1)],
        )
        return get_eligible_user_ratings(
            DataFolder(session, data_dir).train().union(active_ratings), HISTORY + 1
        )

    assert times_ever_shuffled(load_eligible_ratings) < 0.1


@pytest.mark.parametrize(("hub_rows", "most"), [(1000, 2), (70, 3)])
def test_low_support_businesses_are_pruned_but_duplicate_ratings_count(
    times_ever_shuffled, hub_rows, most
):
    rng = random.Random(6)
    rows = [
        (f"u{u}", f"b{b}", rng.randint(1, 5))
        for u in range(300)
        for b in rng.sample(range(1000), 60)
    ]
    # The two ratings of "rare" reach exactly the minimum support when paired with the duplicate ratings of "often".
    rows += [
        ("v", "rare", 1),
        ("w", "rare", 5),
        *[("v", "often", 2)] * 8,
        *[("w", "often", 4)] * 70,
    ]
    rows += [("v", "often", -2)] * 2

    def compute_similarities(session, _):
        session.conf.set("spark.sql.shuffle.partitions", "12")
        similarities_df = pearson_similarities(
            create_ratings_df(session, rows), FilterSettings(80, hub_rows=hub_rows)
        )
        assert [row[:3] for row in similarities_df.collect()] == [("often", "rare", 80)]
        return similarities_df

    shuffle_bytes = (
        times_ever_shuffled(compute_similarities) * N_USERS * HISTORY * 2 * ID_BYTES
    )
    assert shuffle_bytes / (300 * 60 * 59 / 2) < most


def test_additional_pagerank_iterations_do_not_shuffle_ids(times_ever_shuffled):
    """Use long synthetic IDs so that they dominate the shuffle size."""
    rng = random.Random(5)
    ids = sorted(rng.randbytes(ID_BYTES // 2).hex() for _ in range(200))
    edges = [
        (id_a, id_b, 0.5) for offset in (1, 7) for id_a, id_b in zip(ids, ids[offset:])
    ]

    def measure_shuffle_ratio(n_iterations: int) -> float:
        schema = "business_a string, business_b string, similarity double"
        return times_ever_shuffled(
            lambda session, _: pagerank(
                create_small_df(session, edges, schema), n_iterations
            )
        )

    assert measure_shuffle_ratio(8) < 1.5 * measure_shuffle_ratio(1)


def test_split_hubs_does_not_shuffle_non_hub_ids(times_ever_shuffled):
    def find_hub_ratings(session, data_dir):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
        long_history = create_ratings_df(
            session, [("u", f"b{b}", 3) for b in range(HISTORY + 1)]
        )
        hubs = split_hubs(
            DataFolder(session, data_dir).train().union(long_history),
            "user_id",
            HISTORY,
        ).hubs
        assert sorted(hubs.collect()) == sorted(long_history.collect())
        return hubs

    assert times_ever_shuffled(find_hub_ratings) < 0.005


def test_numbering_shuffles_duplicate_ids_once(times_shuffled):
    def encode_business_ids(session, data_dir):
        df = DataFolder(session, data_dir).train().select("business_id").coalesce(1)
        return Numbering.of(df, "business_id").encode(df, "business_id")

    assert times_shuffled(encode_business_ids) < 0.25


def test_clustering_filters_low_similarity_pairs_before_materializing(
    spark, tmp_path, monkeypatch
):
    stars = {"A": "123", "B": "234", "C": "132"}
    rows = [
        (user, business, rating)
        for business, ratings in stars.items()
        for user, rating in zip("uvw", ratings)
    ]
    data_dir = write_tables(tmp_path, ratings_train=rows)
    decode_pairs = Numbering.decode_pairs
    pair_counts = []

    def decode_pairs_spy(numbering, pairs, *columns):
        pair_counts.append(pairs.count())
        return decode_pairs(numbering, pairs, *columns)

    monkeypatch.setattr(Numbering, "decode_pairs", decode_pairs_spy)
    clusters = similarities.similarity_clusters(
        spark, data_dir, settings=FilterSettings(min_co_ratings=3)
    )
    assert sorted(clusters.collect()) == [("A", "A", 2, 1), ("B", "A", 2, 1)]
    assert pair_counts == [1]
