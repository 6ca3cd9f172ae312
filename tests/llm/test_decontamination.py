import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.llm.decontamination import SHARD_BYTES, find_contamination
from ratingflow.llm.fm_index import FmIndex
from ratingflow.llm.queries import benchmark_overlap
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.samples import (
    collect_by_doc_id,
    read_column_by_id,
    create_documents_df,
    generate_overlapping_texts,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 4), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FmIndex(np.array(text, np.int32), sampling=5)
    encoded_pattern = np.array([symbol if symbol in text else -1 for symbol in pattern])
    _, low, high = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    positions = index.locate(np.arange(low.sum(), high.sum()))
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng, texts = random.Random(8), generate_overlapping_texts(8)
    items = [
        (i, text[5 : rng.randint(10, 80)].upper())
        for i, text in enumerate(list(texts.values())[:20])
    ]
    items += [
        (100, None),
        (101, "?!"),
        (102, "two,WORDS"),
        (9, "two words"),
        (None, "one"),
        (103, "ab ab"),
        items[0],
    ]
    texts |= {
        0: "filler " * (SHARD_BYTES // 7) + "two words",
        1: "ends in two",
        2: "words start here, two words",
    }
    result_df = find_contamination(
        create_documents_df(spark, texts.items()),
        create_documents_df(spark, items, ITEMS_SCHEMA),
        4,
        0.05,
        block_bytes,
    )
    rows = collect_by_doc_id(result_df)
    expected = plain.contamination(texts, items, 4)
    assert rows.keys() == texts.keys()
    for doc_id, (mask, item_ids) in expected.items():
        row, words = rows[doc_id], plain.tokenize_for_benchmark(texts[doc_id])
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(mask),
            mask.sum(),
            item_ids,
        )
        assert row["spans"] == plain.mask_to_spans(mask)
        assert plain.tokenize_for_benchmark(row["clean_text"]) == tuple(
            w for w, hit in zip(words, mask) if not hit
        )


def test_flags_five_percent_overlap_and_preserves_all_rows(spark):
    rows = [
        (1, "leak" + " x" * 19),
        (1, "leak" + " x" * 19),
        (None, "leak" + " x" * 20),
        (3, None),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "spans", "item_id"
    )
    result_df = find_contamination(
        docs_df,
        with_clashing_columns(
            create_documents_df(spark, [(7, "Leak")], ITEMS_SCHEMA), "size"
        ),
    )
    expected = [
        (1, True, "mine"),
        (1, True, "mine"),
        (None, False, "mine"),
        (3, False, "mine"),
    ]
    assert_same_rows(result_df.select("doc_id", "contaminated", "item_id"), expected)


def test_empty_tables(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]),
        create_documents_df(spark, [], ITEMS_SCHEMA),
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "item_ids", "clean_text"),
        [(2, 0, [], "a b")],
    )
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_documents_df(spark, [(1, "a")], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_benchmark_overlap_query_matches_brute_force(spark, medium_data):
    items = read_column_by_id(medium_data, "benchmark", "text", "item_id").items()
    expected = []
    for i, (mask, item_ids) in plain.contamination(
        read_column_by_id(medium_data, "documents", "text"), items, 13
    ).items():
        n_hit = int(mask.sum())
        expected.append(
            (
                i,
                len(mask),
                n_hit,
                len(item_ids),
                plain.sha256(",".join(item_ids)),
                20 * n_hit >= max(1, len(mask)),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, medium_data), expected)
