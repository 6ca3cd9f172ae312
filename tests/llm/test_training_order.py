from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingflow.llm.queries import (
    BYTE_RANKS_FILE,
    resolve_tokenizer_path,
    training_shards,
)
from ratingflow.llm.training_order import (
    ShardLayout,
    to_arrow_uri,
    permute_indices,
    read_sequences,
    write_training_shards,
)
from ratingflow.scaling.sizing import create_small_df
from tests.llm import plain
from tests.llm.samples import (
    read_column_by_id,
    create_documents_df,
    generate_overlapping_texts,
    collect_records,
    with_clashing_columns,
)

END_TOKEN = 50256


def build_token_stream(texts) -> list[int]:
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    return [
        token
        for text in texts
        for token in [*reference_tokenizer.encode(text or "").ids, END_TOKEN]
    ]


def read_in_corpus_order(shard_dir: str, index: list[dict]) -> list[int]:
    sequences = list(read_sequences(shard_dir))
    assert sorted(row["slot"] for row in index) == list(range(len(sequences)))
    sorted_index = sorted(index, key=lambda row: row["sequence_id"])
    return [
        token
        for row in sorted_index
        for token in sequences[row["slot"]][: row["n_tokens"]].tolist()
    ]


def get_document_order(index: list[dict]) -> list[int | None]:
    sorted_index = sorted(index, key=lambda row: row["sequence_id"])
    return [
        doc_id
        for doc_id, _ in groupby(
            doc_id for row in sorted_index for doc_id in row["doc_ids"]
        )
    ]


@settings(deadline=None)
@given(st.integers(1, 3000), st.text(max_size=5))
def test_permutation_is_valid_for_any_key_and_size(size, key):
    assert sorted(permute_indices(np.arange(size), size, key)) == list(range(size))


def test_permutations_are_uncorrelated_across_keys_and_positions():
    indices = np.arange(20_000)
    permutation_a, permutation_b = (
        permute_indices(indices, len(indices), key) for key in "ab"
    )
    for left, right in (
        (indices, permutation_a),
        (permutation_a, permutation_b),
        (permutation_a[1:], permutation_a[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.05


def test_shards_store_each_token_once_at_fixed_stride_regardless_of_partitioning(
    spark, at_scale, tmp_path
):
    rows = sorted(
        {
            **generate_overlapping_texts(11, 30),
            0: "a very long text " * 500,
            1: "<|endoftext|> a< >b <",
        }.items()
    )
    rows = [(None, "no id"), rows[0], *rows]
    ranks_path = resolve_tokenizer_path(BYTE_RANKS_FILE)
    first_dir = tmp_path / "one 1"
    second_dir = tmp_path / "two"
    docs_df = with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string"),
        "slot",
        "ids",
        "part",
    )
    index = collect_records(
        write_training_shards(
            docs_df, ranks_path, str(first_dir), "key", 64, 16, n_waves=3
        )
    )
    assert get_document_order(index) == list(dict(rows))
    assert read_in_corpus_order(str(first_dir), index) == build_token_stream(
        text for _, text in rows
    )
    for row in index:
        assert (row["file"], row["byte_offset"]) == (
            f"shard-{row['slot'] // 16:07d}.bin",
            row["slot"] % 16 * 128,
        )
        assert (
            plain.sha256(
                (first_dir / row["file"]).read_bytes()[row["byte_offset"] :][:128]
            )
            == row["sha256"]
        )

    all_sequences = [ids.tolist() for ids in read_sequences(str(first_dir))]
    for slot in (1, 16, 37, len(all_sequences)):
        assert [
            ids.tolist() for ids in read_sequences(str(first_dir), slot)
        ] == all_sequences[slot:]
    for reader_id in range(3):
        assert [
            ids.tolist() for ids in read_sequences(str(first_dir), 37, reader_id, 3)
        ] == all_sequences[37 + reader_id :: 3]
    write_training_shards(
        create_documents_df(at_scale, rows[::-1]).orderBy("doc_id"),
        ranks_path,
        str(second_dir),
        "key",
        64,
        16,
        1,
    )
    assert [ids.tolist() for ids in read_sequences(str(second_dir))] == all_sequences
    assert {file.name for file in second_dir.glob("*.bin")} == {
        row["file"] for row in index
    }
    assert not list(second_dir.glob(".draft-*"))


@pytest.mark.parametrize(
    ("folder", "uri"),
    [
        ("s3a://bucket/shards", "s3://bucket/shards"),
        ("hdfs://host:8020/shards", "hdfs://host:8020/shards"),
        ("/runs/12:30 a", "file:///runs/12%3A30%20a"),
    ],
)
def test_converts_paths_to_arrow_uris(folder, uri):
    assert to_arrow_uri(folder) == uri


def test_encodes_long_run_of_newlines(spark, tmp_path):
    text = "start" + "\n" * 1_100_000 + "end"
    shard_dir = str(tmp_path / "shards")
    index_df = write_training_shards(
        create_documents_df(spark, [(1, text)]),
        resolve_tokenizer_path(BYTE_RANKS_FILE),
        shard_dir,
    )
    assert read_in_corpus_order(
        shard_dir, collect_records(index_df)
    ) == build_token_stream([text])


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        resolve_tokenizer_path(BYTE_RANKS_FILE),
        str(tmp_path / "shards"),
    )
    assert write_training_shards(*args).collect() == list(read_sequences(args[2])) == []
    with pytest.raises(FileExistsError):
        write_training_shards(*args)


def test_training_shards_query_writes_all_documents(spark, small_data, tmp_path):
    shard_dir = str(tmp_path / "shards")
    texts = read_column_by_id(small_data, "documents", "text")
    index = collect_records(training_shards(spark, small_data, shard_dir))
    tokens = read_in_corpus_order(shard_dir, index)
    doc_order = get_document_order(index)
    assert doc_order == list(texts)
    assert tokens == build_token_stream(texts[doc_id] for doc_id in doc_order)
    assert ShardLayout.read(shard_dir).n_tokens == len(tokens)
