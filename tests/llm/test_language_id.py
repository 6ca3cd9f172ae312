import math
import random
import zlib
from collections import Counter
from statistics import fmean

import pytest

from ratingflow.llm.language_id import (
    N_BUCKETS,
    CHUNK_CHARACTERS,
    LanguageModel,
    filter_by_language_score,
)
from ratingflow.llm.queries import language_predictions
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    collect_by_doc_id,
    read_column_by_id,
    create_documents_df,
    generate_random_text,
    with_clashing_columns,
)

LABELED_SCHEMA = "text string, lang string"


def count_ngrams(text: str) -> Counter:
    text = f" {text.lower()} "
    return Counter(
        text[start : start + n] for n in (1, 2, 3) for start in range(len(text) - n + 1)
    )


def test_posteriors_match_naive_bayes_without_feature_hashing(spark):
    examples = [
        ("abba éb", "x"),
        ("ab" * CHUNK_CHARACTERS, "x"),
        ("Baab b" * 9, "y"),
        (None, "z"),
        ("ab", None),
    ]
    texts = dict(enumerate(["ab", "BA", "éb ab", "b"]))
    model = LanguageModel.fit(
        create_documents_df(spark, examples, LABELED_SCHEMA), smoothing=1
    )
    rows = collect_by_doc_id(model.predict(create_documents_df(spark, texts.items())))

    def compute_unnormalized_posterior(text: str, language: str) -> float:
        counts_by_example = [
            count_ngrams(example) for example, lang in examples if lang == language
        ]
        counts = sum(counts_by_example, Counter())
        return len(counts_by_example) * math.prod(
            (counts[ngram] + 1) / (counts.total() + N_BUCKETS)
            for ngram in count_ngrams(text).elements()
        )

    for doc_id, text in texts.items():
        scores = {
            language: compute_unnormalized_posterior(text, language)
            for language in "xy"
        }
        assert rows[doc_id]["lang_pred"] == max(scores, key=scores.get)
        assert rows[doc_id]["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-4
        )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    rng = random.Random(3)
    model = LanguageModel.fit(
        create_documents_df(
            spark,
            [
                (generate_random_text(rng, 500, "abc"), "x"),
                (generate_random_text(rng, 500, "абв"), "y"),
            ],
            LABELED_SCHEMA,
        )
    )
    long_text = f"{generate_random_text(rng, 100_000, 'abc')} {generate_random_text(rng, 200_000, 'абв')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ …🙂"),
        (4, long_text),
        (None, "cab"),
        (None, "cab"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "score")
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "y", 1.0),
        (None, "x", 1.0),
        (None, "x", 1.0),
    ]
    assert_same_rows(
        model.predict(docs_df).select("doc_id", "lang_pred", "score"), expected
    )
    assert_same_rows(
        filter_by_language_score(docs_df, model).select("doc_id", "lang_pred", "score"),
        expected[3:],
    )
    assert model.predict(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0.0)), ([("a", "y"), ("a", "x")], ("x", 0.5))],
)
def test_handles_empty_training_set_and_tied_scores(spark, examples, expected):
    model = LanguageModel.fit(create_documents_df(spark, examples, LABELED_SCHEMA))
    assert_same_rows(
        model.predict(create_documents_df(spark, [(1, "a")])).select(
            "lang_pred", "score"
        ),
        [expected],
    )


def test_language_predictions_query_is_accurate_on_held_out_documents(
    spark, medium_data
):
    rows = collect_by_doc_id(language_predictions(spark, medium_data))
    labels = read_column_by_id(medium_data, "documents", "lang")
    assert {i: row["held_out"] for i, row in rows.items()} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in labels
    }
    assert (
        fmean(
            row["lang_pred"] == labels[i] for i, row in rows.items() if row["held_out"]
        )
        >= 0.98
    )
