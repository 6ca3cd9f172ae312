"""Text quality classifier: a byte-level CNN trained on a sample and applied to the full corpus."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import RaggedArray
from ratingflow.llm.byte_cnn import Weights, predict_probabilities, train
from ratingflow.llm.frames import deduplicate_by_id, sliced_udf, stored
from ratingflow.scaling.sizing import create_small_df, repartition_if_small


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and training hyperparameters.

    The sample is capped at ``max_examples`` texts and ``max_bytes`` in total. Texts longer than
    ``max_text_bytes`` are skipped, not truncated.
    """

    max_examples: int = 4096
    max_text_bytes: int = 1 << 18
    max_bytes: int = 32 << 20
    n_steps: int = 500
    batch_size: int = 24
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Trained quality classifier. Its weights (about 15 KB) are serialized into the task closure."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> Self:
        """Train on the ``text`` of documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Other labels and null ids are ignored, and null text is treated as empty. For duplicate ids, the minimum
        label and the lexicographically greatest text are used. With no training examples, every score is 0.5.
        """
        sample = _sample_labeled_texts(docs, labels, settings)
        texts = RaggedArray.of_texts(sample["text"].combine_chunks())
        targets = sample["quality"].to_numpy()
        return cls(
            train(
                texts,
                targets,
                settings.n_steps,
                settings.batch_size,
                settings.learning_rate,
                settings.seed,
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that the full ``text`` has quality 1.

        Rows are scored independently, and null text is treated as empty.
        """
        weights = self.weights
        score_udf = sliced_udf(
            lambda texts: pa.array(
                predict_probabilities(weights, RaggedArray.of_texts(texts))
            ),
            "double",
        )
        return repartition_if_small(docs).withColumn(
            "score", score_udf(F.col("text").cast("binary"))
        )


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Sample labeled texts in ``doc_id`` hash order, so the result is independent of partitioning."""
    sort_keys = [F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(F.col("quality").cast("int")).alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(settings.max_examples)
    )
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    examples = deduplicate_by_id(
        stored(texts.join(F.broadcast(sampled_labels), "doc_id"))
    )
    sizes = examples.select("doc_id", F.length("text").alias("size")).filter(
        F.col("size") <= settings.max_text_bytes
    )
    sorted_rows = sizes.orderBy(*sort_keys).take(settings.max_examples)
    n_within_budget = np.searchsorted(
        np.cumsum([row.size for row in sorted_rows]), settings.max_bytes, "right"
    )
    selected_docs = create_small_df(
        docs.sparkSession, sorted_rows[:n_within_budget], sizes.schema
    )
    return (
        examples.join(F.broadcast(selected_docs), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
