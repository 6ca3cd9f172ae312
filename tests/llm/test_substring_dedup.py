import random

from pyspark.sql import functions as F

from ratingflow.llm import substring_dedup
from ratingflow.llm.queries import repeated_passage_removal
from ratingflow.llm.stretches import CHUNK_SYMBOLS
from ratingflow.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_edges,
    build_unitigs,
    walk_steps,
)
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
    masks = plain.mark_duplicate_words(texts, window)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert row["spans"] == plain.mask_to_spans(masks[doc_id])
        assert (row["n_words"], row["n_removed"]) == (
            len(masks[doc_id]),
            masks[doc_id].sum(),
        )
        assert plain.split_words(row["kept_text"]) == plain.remove_marked_words(
            texts[doc_id], masks[doc_id]
        )
        assert row["n_removed"] or row["kept_text"] == texts[doc_id]


def test_deduplication_matches_brute_force_on_branching_and_cyclic_passages(at_scale):
    texts = generate_overlapping_texts(3)
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(at_scale, texts.items()), 6),
        texts,
        6,
    )


def test_unitigs_end_at_branch_points(spark):
    rows = [
        (1, 0, b"a b c d e f g h"),
        (2, 0, b"x a b c d e f g h y"),
        (3, 0, b"z d e f g q"),
    ]
    steps_df = walk_steps(
        create_documents_df(spark, rows, "doc_id bigint, start int, text binary"),
        window=3,
    )
    unitigs_df = build_unitigs(find_repeated_edges(steps_df)).select(
        "source_doc_id", "source_start", "n_edges"
    )
    assert_same_rows(unitigs_df, [(1, 0, 3), (1, 3, 2), (1, 5, 1)])


def test_detects_hash_collisions_and_retries_with_new_seed(spark, monkeypatch):
    seeds = []

    def force_collisions_on_first_seed(segments_df, window, seed):
        seeds.append(seed)
        steps_df = walk_steps(segments_df, window, seed)
        return (
            steps_df
            if seed
            else steps_df.withColumns(
                {node_col: F.col(node_col) % 2 for node_col in ("from_node", "to_node")}
            )
        )

    monkeypatch.setattr(substring_dedup, "walk_steps", force_collisions_on_first_seed)
    texts = generate_overlapping_texts(4, n_docs=20)
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, texts.items()), 6), texts, 6
    )
    assert seeds == [0, 1]


def test_finds_repeated_passages_across_chunk_boundaries(spark):
    words = generate_random_text(random.Random(5), CHUNK_SYMBOLS + 500).split()
    words_by_doc = {
        1: words,
        2: words[CHUNK_SYMBOLS - 80 : CHUNK_SYMBOLS + 80],
        3: words[:49],
        4: ["x", *words[7:]],
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_doc.items()}
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, texts.items())), texts, 50
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "x y z"),
        (1, "a b c"),
        (1, "a b c"),
        (2, None),
        (2, "x  y z\na b\tc  end\n"),
    ]
    result_df = remove_repeated_passages(
        with_clashing_columns(create_documents_df(spark, rows), "n_words", "passages"),
        3,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "kept_text", "passages"),
        [(1, 3, "a b c", "mine"), (2, 7, "x  y z\nend\n", "mine")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_repeated_passage_removal_query_matches_brute_force(spark, medium_data):
    texts = read_column_by_id(medium_data, "documents", "text")
    expected = [
        (
            i,
            len(mask),
            int(mask.sum()),
            plain.sha256(b" ".join(plain.remove_marked_words(texts[i], mask))),
        )
        for i, mask in plain.mark_duplicate_words(texts, 50).items()
    ]
    assert_same_rows(repeated_passage_removal(spark, medium_data), expected)
