import random

from tokenizers import Tokenizer

import corpus_pipeline
from ratingflow.llm.queries import WORD_BPE_FILE, resolve_tokenizer_path
from tests.llm import plain
from tests.llm.samples import (
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_folder(spark, data_dir, texts, benchmark_items):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "n_words",
        "spans",
        "contaminated",
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_documents_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.dtypes


def test_each_stage_filters_expected_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    rng = random.Random(12)
    base, passage, question, clean, tail = (
        generate_random_text(rng, n_words) for n_words in (20_000, 60, 20, 300, 200)
    )
    texts = {
        0: f"{base}\n\n{passage}",
        1: None,
        2: "",
        3: "12 34 !",
        4: f"{base}\n\n{passage} edited",
        5: f"Start:\n{passage} {tail}",
        6: passage,
        7: f"{generate_random_text(rng, 100)} {question}",
        8: f" {clean}\t\n",
    }
    input_dtypes = write_folder(
        spark,
        tmp_path,
        [*texts.items(), (8, texts[8]), (None, "no id")],
        [(1, question)],
    )
    result = collect_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == input_dtypes for stage_df in stage_dfs)
    doc_ids_by_stage = [
        {row.doc_id for row in stage_df.select("doc_id").collect()}
        for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        {None, 0, 4, 5, 6, 7, 8},
        {0, 5, 6, 7, 8},
        {0, 5, 7, 8},
        {0, 5, 8},
    ]

    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_BPE_FILE))
    )
    texts[5] = f"Start:\n{tail}"
    for doc_id, row in collect_by_doc_id(stage_dfs[-1]).items():
        assert (row["text"], row["n_chars"], row["score"]) == (
            texts[doc_id],
            len(texts[doc_id]),
            "mine",
        )
        ids = reference_tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        assert result[doc_id]["token_ids"] == ids
        assert result[doc_id]["decoded_sha256"] == plain.sha256(
            reference_tokenizer.decode(ids)
        )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_folder(spark, tmp_path, [], [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids", "n_tokens")
        .collect()
        == []
    )


def test_language_filter_on_unlabeled_data_drops_only_texts_without_letters(
    spark, small_data
):
    rows = [
        (1, "plain words", None),
        (2, "12 + 3", None),
        (3, None, None),
        (4, "", None),
        (5, "ÿ", None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filtered_df = corpus_pipeline.identify_languages(spark, docs_df, small_data)
    assert sorted(map(tuple, filtered_df.collect())) == [rows[0], rows[4]]
