"""A small byte-level CNN text classifier with manual backpropagation.

Each text is split into overlapping chunks that cover it fully. Each chunk passes through a byte embedding,
a convolution, max pooling and a hidden layer to produce a feature vector of size ``N_TRAITS``.
The features are mean- and max-pooled across chunks to predict one probability per text.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratingflow.llm.batches import RaggedArray, lengths_to_offsets, concat_ranges

PADDING_ID = 256
EMBEDDING_SIZE = 8
FILTER_WIDTH = 4
N_FILTERS = 32
N_TRAITS = 16
# Chunks overlap just enough for every convolution window to fit entirely within one chunk.
CHUNK_STRIDE = 128
CHUNK_BYTES = CHUNK_STRIDE + FILTER_WIDTH - 1
CHUNKS_PER_STEP = 64

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Chunks:
    """Chunk offsets and mean-pooling weights for a batch of texts. An empty text gets one all-padding chunk."""

    values: np.ndarray
    starts: np.ndarray
    n_bytes: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Self:
        n_chunks = np.maximum(1, -(-texts.lengths // CHUNK_STRIDE))
        text_indices = np.repeat(np.arange(len(texts)), n_chunks)
        starts = texts.offsets[text_indices] + CHUNK_STRIDE * concat_ranges(
            np.zeros(len(texts), np.int64), n_chunks
        )
        n_bytes = texts.offsets[text_indices + 1] - starts
        chunk_weights = (
            np.clip(n_bytes, 1, CHUNK_STRIDE)
            / np.maximum(1, texts.lengths)[text_indices]
        )
        values = np.append(texts.values, np.zeros(CHUNK_BYTES, np.uint8))
        return cls(
            values,
            starts,
            n_bytes,
            text_indices,
            lengths_to_offsets(n_chunks)[:-1],
            chunk_weights.astype(np.float32)[:, None],
        )

    def symbols(self, chunk_slice: slice) -> np.ndarray:
        byte_ids = sliding_window_view(self.values, CHUNK_BYTES)[
            self.starts[chunk_slice]
        ].astype(np.int16)
        byte_ids[np.arange(CHUNK_BYTES) >= self.n_bytes[chunk_slice, None]] = PADDING_ID
        return byte_ids

    def steps(self) -> list[slice]:
        return [
            slice(start, start + CHUNKS_PER_STEP)
            for start in range(0, len(self.starts), CHUNKS_PER_STEP)
        ]


def init_weights(rng: np.random.Generator, positive_rate: float) -> Weights:
    """Initialize random weights, with an output layer that predicts ``positive_rate`` for every text."""

    def init_layer(n_inputs: int, n_outputs: int) -> np.ndarray:
        return rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs))

    weights = {
        "embedding": rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING_SIZE)),
        "filters": init_layer(FILTER_WIDTH * EMBEDDING_SIZE, N_FILTERS),
        "hidden": init_layer(N_FILTERS, N_TRAITS),
        "hidden_bias": np.zeros(N_TRAITS),
        "output": np.zeros(2 * N_TRAITS),
        "output_bias": np.log([positive_rate / (1 - positive_rate)]),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict_probabilities(weights: Weights, texts: RaggedArray) -> np.ndarray:
    chunks = Chunks.of(texts)
    pooled = np.concatenate(
        [
            _conv_activations(weights, chunks.symbols(chunk_slice)).max(axis=0)
            for chunk_slice in chunks.steps()
        ]
    )
    return _forward_head(weights, chunks, pooled)[-1]


def compute_gradients(
    weights: Weights, texts: RaggedArray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss. They flow only through each filter's maximum activation."""
    chunks = Chunks.of(texts)
    max_ngrams = np.concatenate(
        [
            _max_activation_ngrams(weights, chunks.symbols(chunk_slice))
            for chunk_slice in chunks.steps()
        ]
    )
    inputs = (
        weights["embedding"]
        .take(max_ngrams, axis=0)
        .reshape(len(max_ngrams), N_FILTERS, -1)
    )
    pooled = np.einsum("cfk,fk->cf", inputs, np.ascontiguousarray(weights["filters"].T))
    chunk_features, text_features, probabilities = _forward_head(
        weights, chunks, pooled
    )

    d_logit = ((probabilities - labels) / len(labels)).astype(pooled.dtype)
    d_mean, d_max = np.hsplit(np.outer(d_logit, weights["output"]), 2)
    is_max = chunk_features == text_features[chunks.texts, N_TRAITS:]
    d_max = d_max / np.add.reduceat(is_max, chunks.firsts, dtype=pooled.dtype)
    d_hidden = (d_mean[chunks.texts] * chunks.shares + d_max[chunks.texts] * is_max) * (
        1 - chunk_features**2
    )
    d_pooled = d_hidden @ weights["hidden"].T

    # Accumulate the gradient for each (byte ID, filter tap) pair.
    n_taps = N_FILTERS * FILTER_WIDTH
    flat_indices = max_ngrams.reshape(-1, n_taps).astype(np.intp) * n_taps + np.arange(
        n_taps
    )
    d_taps = np.bincount(
        flat_indices.ravel(),
        np.repeat(d_pooled, FILTER_WIDTH),
        (PADDING_ID + 1) * n_taps,
    ).reshape(-1, n_taps)
    return {
        "embedding": d_taps @ weights["filters"].T.reshape(n_taps, EMBEDDING_SIZE),
        "filters": (d_taps.T @ weights["embedding"]).reshape(N_FILTERS, -1).T,
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_logit @ text_features,
        "output_bias": d_logit.sum(keepdims=True),
    }


def train(
    texts: RaggedArray,
    labels: np.ndarray,
    n_steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> Weights:
    """Train with Adam (Kingma and Ba 2015) on random mini-batches of full texts, with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng, (labels.sum() + 1) / (len(labels) + 2))
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1 if len(labels) else 0):
        rows = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        batch = texts.excerpts(texts.offsets[rows], texts.lengths[rows])
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(weights, batch, labels[rows]).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def _conv_activations(weights: Weights, byte_ids: np.ndarray) -> np.ndarray:
    """Return the convolution activations, indexed by (position, chunk, filter)."""
    embedded = weights["embedding"].take(byte_ids, axis=0).reshape(len(byte_ids), -1)
    windows = sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING_SIZE, axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    return windows.transpose(1, 0, 2) @ weights["filters"]


def _max_activation_ngrams(weights: Weights, byte_ids: np.ndarray) -> np.ndarray:
    """Return the byte n-gram with the highest activation for each chunk and filter."""
    activations = _conv_activations(weights, byte_ids)
    positions = np.arange(CHUNK_STRIDE, dtype=np.uint8)[:, None, None]
    # Several times faster than an argmax along the first axis.
    max_positions = ((activations == activations.max(axis=0)) * positions).max(axis=0)
    return sliding_window_view(byte_ids, FILTER_WIDTH, axis=1)[
        np.arange(len(byte_ids))[:, None], max_positions
    ]


def _forward_head(
    weights: Weights, chunks: Chunks, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-chunk features, pooled per-text features and predicted probabilities."""
    chunk_features = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    means = np.add.reduceat(chunk_features * chunks.shares, chunks.firsts)
    maxima = np.maximum.reduceat(chunk_features, chunks.firsts)
    text_features = np.hstack([means, maxima])
    logits = (text_features @ weights["output"] + weights["output_bias"]).astype(float)
    return chunk_features, text_features, (1 + np.tanh(logits / 2)) / 2
