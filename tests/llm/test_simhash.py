import os
import random

import pytest

from ratingflow.llm.queries import near_duplicates
from ratingflow.llm.simhash import drop_near_duplicates, fingerprint_groups, simhash
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.samples import (
    read_column_by_id,
    create_documents_df,
    generate_overlapping_texts,
    generate_random_text,
    with_clashing_columns,
)


def to_signed_int64(fingerprint: int) -> int:
    return int.from_bytes(fingerprint.to_bytes(8), signed=True)


@pytest.mark.parametrize("shingle_words", [1, 3, 9])
def test_fingerprints_match_reference_on_edge_cases_and_long_texts(
    spark, shingle_words
):
    texts = {
        **generate_overlapping_texts(6),
        0: generate_random_text(random.Random(6), 70_000, "abcABCÉ"),
    }
    docs_df = create_documents_df(spark, texts.items())
    assert_same_rows(
        docs_df.select("doc_id", simhash(docs_df.text, shingle_words)),
        [
            (doc_id, to_signed_int64(plain.fingerprint(text, shingle_words)))
            for doc_id, text in texts.items()
        ],
    )


@pytest.mark.parametrize(
    ("session", "max_distance", "cell_rows"), [("at_scale", 3, 60), ("spark", 5, 2000)]
)
def test_connected_components_match_brute_force_on_chains_and_dense_clusters(
    request, session, max_distance, cell_rows
):
    rng = random.Random(7)

    def flip_random_bits(fingerprint: int, n_bits: int, bit_width: int = 64) -> int:
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), n_bits)
        )

    center = rng.getrandbits(64)
    values = [0, 0, 7, (1 << 64) - 1]
    values += [
        flip_random_bits(center, rng.randint(0, 6), bit_width=28) for _ in range(500)
    ]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], rng.randint(0, max_distance + 1)))
    fingerprints = dict(
        zip(rng.sample(range(-5000, 5000), len(values)), values, strict=True)
    )
    rows = [
        (doc_id, to_signed_int64(fingerprint))
        for doc_id, fingerprint in fingerprints.items()
    ]
    fingerprints_df = create_documents_df(
        request.getfixturevalue(session), rows, "doc_id bigint, fingerprint bigint"
    )
    groups_df = fingerprint_groups(fingerprints_df, max_distance, cell_rows).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, plain.find_connected_components(fingerprints, max_distance).items()
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (4, "A  b"),
        (4, "A  b"),
        (5, "a b"),
        (2, None),
        (3, ""),
        (6, "a b"),
        (6, "other words"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "fingerprint", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, None, "mine"), (4, "A  b", "mine"), (6, "other words", "mine")]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "component_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    fingerprints = {
        i: plain.fingerprint(text)
        for i, text in read_column_by_id(data_dir, "documents", "text").items()
    }
    component_ids = plain.find_connected_components(fingerprints, 3)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in component_ids.items()
    )
    assert_same_rows(
        near_duplicates(spark, data_dir),
        [(i, f"{fingerprints[i]:016x}", component_ids[i]) for i in fingerprints],
    )
