import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from ratingflow.llm.bpe import BpeTokenizer
from ratingflow.llm.bpe_trie import TrieEncoder, build_merge_tables
from ratingflow.llm.queries import WORD_BPE_FILE, bpe_round_trip, resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    collect_records,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


def generate_edge_case_texts() -> list[str | None]:
    """Generate synthetic texts covering normalization and pre-tokenization edge cases."""
    rng = random.Random(9)
    parts = [
        *"aeAE19' \n\t.<|>",
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ]
    parts += [
        "</w>",
        *"ßàİΣ",
        *map(
            chr,
            [0x1C, 0x85, 0xA0, 0x301, 0x338, 0x1100, 0x1161, 0x2000, 0x3000, 0xA7CB],
        ),
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    codepoint_texts = [
        f"a{chr(codepoint)}b {chr(codepoint)} 1"
        for codepoint in [*range(0x400), *range(0x400, 0xD800, 97)]
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        *codepoint_texts,
        "a" * 5000,
        "".join(rng.choices("thein", k=30_000)),
    ]


@settings(deadline=None)
@given(
    st.randoms(use_true_random=False),
    st.sets(st.text("ab", min_size=1, max_size=14), max_size=20),
)
def test_trie_encoder_matches_reference_bpe_for_random_merges(rng, words):
    vocabulary, merges = {"a": 0, "b": 1}, []
    for _ in range(12):
        pair = rng.choice(list(vocabulary)), rng.choice(list(vocabulary))
        if "".join(pair) not in vocabulary:
            vocabulary["".join(pair)] = len(vocabulary)
            merges.append(pair)
    reference_bpe = models.BPE(vocabulary, merges)
    encodings = TrieEncoder(**build_merge_tables(vocabulary, merges, None)).encode(
        words
    )
    assert encodings == {
        word: tuple(token.id for token in reference_bpe.tokenize(word))
        for word in words
    }


def test_shared_prefix_is_encoded_once():
    encoder = TrieEncoder(
        **build_merge_tables({"a": 0, "b": 1, "ab": 2}, [("a", "b")], None)
    )
    assert encoder.encode(["ababa", "ababb", "abab"]) == {
        "ababa": (2, 2, 0),
        "ababb": (2, 2, 1),
        "abab": (2, 2),
    }
    assert encoder.n_prefixes_encoded == 6


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE_FILE])
def test_encode_and_decode_match_tokenizers_library_on_edge_cases(spark, name):
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    texts = generate_edge_case_texts()
    encoded_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "ids", tokenizer.encode(F.col("text"))
    )
    rows = collect_records(
        encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids")))
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["ids"]
            == reference_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids
        ), ascii(row["text"])
        assert row["decoded"] == reference_tokenizer.decode(
            row["ids"], skip_special_tokens=False
        )
        assert name == WORD_BPE_FILE or row["decoded"] == (row["text"] or "")


def test_decode_skips_null_and_unknown_ids_and_encode_handles_empty_input(spark):
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(WORD_BPE_FILE))
    token_ids_df = create_documents_df(
        spark,
        [(1, None), (2, []), (3, [0, None, -4, 10**6, 1])],
        "doc_id int, ids array<int>",
    )
    assert_same_rows(
        token_ids_df.select("doc_id", tokenizer.decode(token_ids_df.ids)),
        [(1, ""), (2, ""), (3, '! "')],
    )
    assert (
        create_documents_df(spark, []).select(tokenizer.encode(F.col("text"))).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    unsupported_config = {
        **json.loads(resolve_tokenizer_path(BYTE_BPE_FILE).read_bytes()),
        "normalizer": {"type": "NFKD"},
    }
    (tmp_path / "changed.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="can be read"):
        BpeTokenizer(spark, tmp_path / "changed.json")


def test_bpe_round_trip_query_matches_tokenizers_library(spark, small_data):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_BPE_FILE))
    )
    expected = []
    for doc_id, text in read_column_by_id(small_data, "documents", "text").items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                plain.sha256(np.array(ids, "<u4").tobytes()),
                plain.sha256(decoded),
            )
        )
    assert_same_rows(bpe_round_trip(spark, small_data), expected)
