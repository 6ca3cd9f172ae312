import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.llm.batches import RaggedArray, lengths_to_offsets
from ratingflow.llm.queries import repeated_byte_removal
from ratingflow.llm.stretches import CHUNK_SYMBOLS, find_anchor_runs
from ratingflow.llm.suffix_buckets import compute_bucket_pointers
from ratingflow.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.samples import (
    collect_by_doc_id,
    read_column_by_id,
    create_documents_df,
    generate_overlapping_texts,
    generate_random_text,
    with_clashing_columns,
)


def assert_matches_brute_force(result_df, texts, window):
    rows = collect_by_doc_id(result_df)
    masks = plain.mark_duplicate_bytes(texts, window)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert row["spans"] == plain.mask_to_spans(masks[doc_id])
        assert (row["n_bytes"], row["n_removed"]) == (
            len(masks[doc_id]),
            masks[doc_id].sum(),
        )
        assert row["kept_bytes"] == plain.kept_bytes(texts[doc_id], masks[doc_id])


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 70_000]), max_size=200))
def test_full_bucket_refinement_sorts_all_suffixes(symbols):
    symbols = [*symbols, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert (
        np.argsort(compute_bucket_pointers(np.array(symbols))).tolist() == suffix_array
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"\0\xff" * 9]), min_size=1, max_size=40),
    st.integers(1, 60),
)
def test_suffixes_share_bucket_iff_prefixes_match_up_to_depth(parts, depth):
    data = b"".join(parts)
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    pairs = {
        (data[start : start + depth], pointers[start])
        for start in range(len(data) - depth + 1)
    }
    assert len(pairs) == len(dict(pairs)) == len({pointer for _, pointer in pairs})


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=60), min_size=1, max_size=5),
    st.integers(1, 8),
)
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(rows, ngram_size):
    runs = find_anchor_runs(
        RaggedArray(
            np.array(sum(rows, []), np.uint8), lengths_to_offsets(list(map(len, rows)))
        ),
        8,
        ngram_size,
    )
    anchor_by_window, covered_windows = {}, []
    for row, run_start, n_windows, anchor in zip(
        runs.rows, runs.starts, runs.n_windows, runs.anchors, strict=True
    ):
        for start in range(run_start, run_start + n_windows):
            covered_windows.append((row, start))
            assert (
                anchor_by_window.setdefault(tuple(rows[row][start : start + 8]), anchor)
                == anchor
            )
    assert covered_windows == [
        (row, start)
        for row, symbols in enumerate(rows)
        for start in range(len(symbols) - 7)
    ]


@pytest.mark.parametrize(
    ("session", "anchor_bytes"), [("spark", 1 << 20), ("at_scale", 150)]
)
def test_removes_overlapping_duplicates_regardless_of_anchor_splitting(
    request, session, anchor_bytes
):
    texts = generate_overlapping_texts(1)
    docs_df = create_documents_df(request.getfixturevalue(session), texts.items())
    assert_matches_brute_force(
        remove_repeated_bytes(docs_df, 20, anchor_bytes), texts, 20
    )


def test_finds_repeated_bytes_across_chunk_boundaries(spark):
    long_text = generate_random_text(random.Random(2), CHUNK_SYMBOLS // 2, "abcdefgh")
    texts = {
        1: long_text,
        2: f"x{long_text[50:]}",
        3: long_text[CHUNK_SYMBOLS - 50 :][:100],
        4: "z" * 70_000,
        5: long_text[:99],
    }
    assert_matches_brute_force(
        remove_repeated_bytes(create_documents_df(spark, texts.items())), texts, 100
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "abcdef"),
        (1, "abcdef"),
        (1, "abcdef"),
        (2, "a"),
        (2, None),
        (2, "xxabcde"),
    ]
    result_df = remove_repeated_bytes(
        with_clashing_columns(create_documents_df(spark, rows), "N_BYTES", "spans"), 5
    )
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "kept_bytes", "start", "`a.b`"),
        [(1, 6, b"abcdef", "mine", "mine"), (2, 7, b"xx", "mine", "mine")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []


def test_repeated_byte_removal_query_matches_brute_force(spark, small_data):
    texts = read_column_by_id(small_data, "documents", "text")
    expected = [
        (
            i,
            len(mask),
            int(mask.sum()),
            len(plain.mask_to_spans(mask)),
            plain.sha256(plain.kept_bytes(texts[i], mask)),
        )
        for i, mask in plain.mark_duplicate_bytes(texts, 100).items()
    ]
    assert_same_rows(repeated_byte_removal(spark, small_data), expected)
