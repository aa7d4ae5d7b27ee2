"""A small byte-level convolutional network for text classification.

    overlapping chunks -> byte embeddings -> convolution -> max pooling per chunk -> hidden layer
                       -> mean over all chunks -> one probability

Max pooling captures which patterns are present in or absent from a chunk, so the network can detect
both noisy and repetitive text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chunkwell.llm.kernels.arrays import (
    from_binary,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)

CHUNK_BYTES = 128
CHUNK_OVERLAP = 8
EMBEDDING_SIZE = 6
FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 32

# Texts shorter than a chunk are padded with a byte that never occurs in UTF-8.
PADDING_BYTE = 0xFF
CHUNKS_PER_BLOCK = 32

# Each training step uses this many texts per class, with a few chunks sampled from each text.
TEXTS_PER_CLASS = 24
CHUNKS_PER_TEXT = 4
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.15

# Fraction of texts augmented with a shuffled alphabet, so a small training set teaches structure, not vocabulary.
ALPHABET_SHUFFLE_RATE = 0.5


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, using all of its bytes."""
        chunks, offsets = split_into_chunks(texts)
        blocks = np.split(
            chunks, range(CHUNKS_PER_BLOCK, len(chunks), CHUNKS_PER_BLOCK)
        )
        pooled = np.concatenate(
            [self._convolve(block)[1].max(axis=0) for block in blocks]
        )
        chunk_logits = (self._activate(pooled) @ self.output).astype(np.float64)
        return _sigmoid(
            np.add.reduceat(chunk_logits, offsets[:-1]) / np.diff(offsets)
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the gradients of the mean cross-entropy. Each text must have equally many consecutive ``chunks``."""
        chunks_per_text = len(chunks) // len(labels)
        windows, feature_maps = self._convolve(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = (feature_maps == pooled).argmax(axis=0)
        chunk_idx = np.arange(len(chunks))[:, None]
        activations = self._activate(pooled)
        logits = (activations @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias
        grad_chunk_logits = np.repeat(
            _sigmoid(logits) - labels, chunks_per_text
        ).astype(pooled.dtype) / len(chunks)
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        window_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            chunk_idx, max_positions
        ].ravel()
        return ByteNetwork(
            embedding=np.column_stack(
                [np.bincount(window_bytes, column, 256) for column in grad_windows.T]
            ),
            filters=np.einsum(
                "cfw,cf->wf", windows[max_positions, chunk_idx], grad_pooled
            ),
            hidden=(pooled - 1).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_chunk_logits @ activations,
            output_bias=grad_chunk_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and the feature maps, both indexed by position and then by chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return windows, (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            -1, len(chunks), NUM_FILTERS
        )

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the hidden ReLU layer. Pooled values start near 1, and centering them makes training much faster."""
        return np.maximum((pooled - 1) @ self.hidden + self.hidden_bias, 0)


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks that cover every byte. Return the chunks and each text's chunk offset."""
    data, offsets = from_binary(texts)
    sizes = np.diff(offsets)
    extra_bytes = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = 1 - extra_bytes // -(CHUNK_BYTES - CHUNK_OVERLAP)
    text_idx = segment_ids(counts)
    starts = (
        offsets[text_idx]
        + concat_ranges(0, counts)
        * extra_bytes[text_idx]
        // np.maximum(counts - 1, 1)[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= sizes[text_idx, None]] = PADDING_BYTE
    return chunks, sizes_to_offsets(counts)


def sample_views(text: str | None, num_views: int, seed: int) -> np.ndarray:
    """Return ``num_views`` training views of a text, each a uniform random sample of its chunks."""
    chunks = split_into_chunks(pa.array([text], pa.large_string()))[0]
    return chunks[
        np.random.default_rng(seed % 2**64).integers(
            0, len(chunks), (num_views, CHUNKS_PER_TEXT)
        )
    ]


def fit(
    negative_views: np.ndarray, positive_views: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, using each view at most once."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    labels = np.repeat([0, 1], TEXTS_PER_CLASS)
    class_views = [
        rng.permutation(views.reshape(-1, CHUNKS_PER_TEXT, CHUNK_BYTES))
        for views in (negative_views, positive_views)
    ]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [
                views[(step - 1) * TEXTS_PER_CLASS : step * TEXTS_PER_CLASS]
                for views in class_views
            ]
        )
        grads = network.gradients(_shuffle_alphabets(batch, rng), labels)
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network


def build_constant_network(odds: float) -> ByteNetwork:
    """Build a network that predicts the given odds of class 1 (good text) for every input."""
    network = init_network(np.random.default_rng(0))
    network.output[:], network.output_bias[:] = 0, np.log(odds)
    return network


def init_network(rng: np.random.Generator) -> ByteNetwork:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    window_size = FILTER_WIDTH * EMBEDDING_SIZE
    return ByteNetwork(
        embedding=sample_normal(0.5, 256, EMBEDDING_SIZE),
        filters=sample_normal(window_size**-0.5, window_size, NUM_FILTERS),
        hidden=sample_normal(NUM_FILTERS**-0.5, NUM_FILTERS, HIDDEN_UNITS),
        hidden_bias=sample_normal(0.1, HIDDEN_UNITS),
        output=sample_normal(HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        output_bias=sample_normal(0, 1),
    )


def _shuffle_alphabets(texts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Permute the letters a-z in a random subset of texts, and return the concatenated chunks of all texts."""
    alphabets = np.tile(np.arange(256, dtype=np.uint8), (len(texts), 1))
    letters = slice(ord("a"), ord("z") + 1)
    shuffle_mask = rng.random(len(texts)) < ALPHABET_SHUFFLE_RATE
    alphabets[shuffle_mask, letters] = rng.permuted(
        alphabets[shuffle_mask, letters], axis=1
    )
    return np.take_along_axis(alphabets, texts.reshape(len(texts), -1), axis=1).reshape(
        -1, CHUNK_BYTES
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
