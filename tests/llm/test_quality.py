import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.llm.batches import RaggedArray
from ratingflow.llm.byte_cnn import (
    FILTER_WIDTH,
    PADDING_ID,
    Chunks,
    compute_gradients,
    init_weights,
    predict_probabilities,
)
from ratingflow.llm.quality import QualityModel, TrainingSettings
from ratingflow.llm.queries import quality_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    read_column_by_id,
    create_documents_df,
    generate_random_text,
    collect_records,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    weights = {
        name: w + rng.normal(0, 0.1, w.shape)
        for name, w in init_weights(rng, 0.5).items()
    }
    texts = RaggedArray.of_texts(
        pa.array([generate_random_text(random.Random(0), 90), "short", ""])
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = predict_probabilities(
            {**weights, name: weights[name] + delta}, texts
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in compute_gradients(weights, texts, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_every_convolution_window_is_contained_in_a_chunk():
    text = generate_random_text(random.Random(1), 300).encode()
    rows = Chunks.of(RaggedArray.of_texts(pa.array([text]))).symbols(slice(None))
    chunks = [bytes(row[row != PADDING_ID].tolist()) for row in rows]
    assert all(
        any(text[i : i + FILTER_WIDTH] in chunk for chunk in chunks)
        for i in range(len(text))
    )


def test_trailing_noise_lowers_score_and_edge_case_rows_are_scored(spark):
    rng = random.Random(2)
    # Synthetic texts, with noise appended to every other one to make it low quality.
    texts = {
        i: generate_random_text(rng, rng.randint(20, 400)) + " $$$ ###" * 9 * (i % 2)
        for i in range(80)
    }
    labels = [
        *((i, 1 - i % 2) for i in texts),
        (None, 1),
        (0, None),
        (2, 7),
        (999, 0),
        (4, 1),
    ]
    docs_df = create_documents_df(spark, [*texts.items(), (0, None), (None, "x")])
    labels = with_clashing_columns(
        create_documents_df(spark, labels, LABELS_SCHEMA), "text"
    )
    model = QualityModel.fit(docs_df, labels, TrainingSettings(n_steps=80))

    long_text = generate_random_text(rng, 300_000)
    rows = [
        (1, long_text),
        (2, long_text + " $$$ ###" * 9),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    scored_rows = collect_records(
        model.score(with_clashing_columns(create_documents_df(spark, rows), "score"))
    )
    scores = {row["text"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[rows[1][1]] < min(0.5, scores[long_text] - 0.2)
    assert scores[None] == pytest.approx(scores[""], abs=1e-5)
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "training"),
    [
        ([], TrainingSettings()),
        ([(1, 0)], TrainingSettings(max_bytes=3)),
        ([(1, 0)], TrainingSettings(max_text_bytes=3)),
    ],
)
def test_score_defaults_to_half_without_training_examples_within_size_limits(
    spark, labels, training
):
    docs_df = create_documents_df(spark, [(1, "some text")])
    assert (
        QualityModel.fit(
            docs_df, create_documents_df(spark, labels, LABELS_SCHEMA), training
        )
        .score(docs_df)
        .first()
        .score
        == 0.5
    )


def test_quality_scores_query_meets_per_class_recall_on_held_out_documents(
    spark, medium_data
):
    rows = collect_by_doc_id(quality_scores(spark, medium_data))
    labels = read_column_by_id(medium_data, "labels", "quality")
    assert rows.keys() == read_column_by_id(medium_data, "documents", "text").keys()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in rows.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows.values())
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        held_out = [
            rows[i] for i in labels if labels[i] == label and rows[i]["held_out"]
        ]
        assert fmean(row["predicted"] == label for row in held_out) >= min_recall
