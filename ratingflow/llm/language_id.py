"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task computes partial n-gram counts for the labeled texts, which Spark then aggregates. The
log-probability matrix has one row per language and one column per hash bucket regardless of corpus size,
so it is broadcast. Each batch of texts is scored as a sparse count matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
    make_struct_array,
)
from ratingflow.llm.frames import sliced_udf, stored, slice_text_batch, expand_struct
from ratingflow.scaling.sizing import repartition_if_small

UNDETERMINED = "und"
BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS
# Caps the broadcast matrix at 256 MB (four bytes per entry).
MAX_LANGUAGES = 256
CHUNK_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihoods[i, b]`` is the log-probability that an n-gram of language ``i`` hashes to bucket ``b``."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int

    @classmethod
    def fit(cls, docs: DataFrame, max_order: int = 3, smoothing: float = 0.01) -> Self:
        """Train on rows with non-null ``text`` and ``lang``, using n-grams of 1 to ``max_order`` characters.

        Rows are not deduplicated. If there are no labeled rows, the model has no languages.
        """
        labeled = docs.select(
            F.col("lang").cast("string"), F.col("text").cast("binary")
        ).dropna()
        counts = stored(
            repartition_if_small(labeled)
            .mapInArrow(
                partial(_count_by_language, max_order=max_order),
                "lang string, bucket int, n bigint",
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
        )
        doc_counts = dict(
            counts.filter(F.col("bucket") == N_BUCKETS)
            .select("lang", "n")
            .take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
        languages = sorted(doc_counts)
        matrix = np.zeros((len(languages), N_BUCKETS), np.float32)
        counts_by_lang = (
            counts.filter(F.col("bucket") < N_BUCKETS)
            .groupBy("lang")
            .agg(F.collect_list(F.struct("bucket", "n")))
        )
        for language, bucket_counts in zip(
            *counts_by_lang.toArrow().columns, strict=True
        ):
            smoothed = np.full(N_BUCKETS, float(smoothing))
            smoothed[
                bucket_counts.values.field("bucket").to_numpy()
            ] += bucket_counts.values.field("n").to_numpy()
            matrix[languages.index(language.as_py())] = np.log(
                smoothed / smoothed.sum()
            )
        priors = np.array(
            [doc_counts[language] / sum(doc_counts.values()) for language in languages]
        )
        return cls(languages, np.log(priors), matrix, max_order)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

        Rows are scored independently. Texts that are null or contain no letters get 'und' and a score of 0,
        as do all texts if the model has no languages. Ties go to the language that sorts first.
        """
        matrix = docs.sparkSession.sparkContext.broadcast(self.log_likelihoods)
        score_batch = partial(
            _score_languages, self.languages, self.log_priors, matrix, self.max_order
        )
        prediction = sliced_udf(score_batch, "lang_pred string, score double")(
            F.col("text").cast("binary")
        )
        return expand_struct(repartition_if_small(docs), prediction)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add the prediction columns and keep rows whose language is identified with ``score >= min_score``.

    A model with no languages cannot score texts, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return model.predict(docs.filter(F.col("text").rlike(r"\p{L}")))
    return model.predict(docs).filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Lowercase each text and pad it with spaces so the first and last words also have boundaries."""
    return [
        f" {text.decode(errors='replace').lower()} "
        for text in texts.fill_null(b"").to_pylist()
    ]


def _ngram_buckets(
    texts: list[str], max_order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's first row index and its n-grams, encoded as ``row << BUCKET_BITS | bucket``."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    characters = RaggedArray(
        code_points, lengths_to_offsets([len(text) for text in texts])
    )
    for first_row, _, chunk in characters.pieces(CHUNK_CHARACTERS, max_order - 1):
        row_prefixes = np.repeat(
            np.arange(len(chunk), dtype=np.uint32) << BUCKET_BITS, chunk.lengths
        )
        hashes = np.ones(len(row_prefixes) + 1, np.uint32)
        keys = []
        for offset in range(min(max_order, len(row_prefixes))):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ chunk.values[offset:]
            ) * np.uint32(0x9E3779B1)
            start_prefixes = row_prefixes[: len(hashes)]
            is_same_row = (start_prefixes == row_prefixes[offset:])[:CHUNK_CHARACTERS]
            keys.append(
                (start_prefixes | hashes >> (32 - BUCKET_BITS))[:CHUNK_CHARACTERS][
                    is_same_row
                ]
            )
        yield first_row, np.concatenate(keys)


def _count_by_language(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language and bucket. The extra bucket ``N_BUCKETS`` holds the document count."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.append(np.zeros(N_BUCKETS, np.int64), len(texts))
            for row_slice in slice_text_batch(texts):
                for _, keys in _ngram_buckets(
                    _normalize_texts(texts[row_slice]), max_order
                ):
                    np.add.at(counts, keys & (N_BUCKETS - 1), 1)
            buckets = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


def _score_languages(
    languages: list[str],
    log_priors: np.ndarray,
    matrix: Broadcast,
    max_order: int,
    column: pa.Array,
) -> pa.StructArray:
    texts = _normalize_texts(column)
    log_joint = np.tile(log_priors, (len(texts), 1))
    for first_row, keys in _ngram_buckets(texts, max_order):
        # Sorting and counting the keys gives the chunk's text-by-bucket count matrix in CSR form.
        keys.sort()
        key_starts = np.flatnonzero(run_start_mask(keys))
        keys, counts = keys[key_starts], np.diff(key_starts, append=len(keys)).astype(
            float
        )
        rows = keys >> BUCKET_BITS
        buckets = (keys & (N_BUCKETS - 1)).astype(np.intp)
        row_starts = np.flatnonzero(run_start_mask(rows))
        for lang_idx, log_likelihoods in enumerate(matrix.value):
            log_joint[first_row + rows[row_starts], lang_idx] += np.add.reduceat(
                log_likelihoods[buckets] * counts, row_starts
            )

    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if languages:
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        log_joint = log_joint[has_letter]
        predictions[has_letter] = np.array(languages, object)[log_joint.argmax(axis=1)]
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return make_struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)
