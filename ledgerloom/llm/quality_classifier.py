"""Text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and
a hidden layer, and the activations are averaged over all chunks to produce one probability.
Pooling per chunk lets the network detect what a passage lacks, such as variety, and prevents a single
outlier line from dominating the score of a long document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    Texts,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    to_struct_array,
)
from ledgerloom.llm.frames import annotate
from ledgerloom.llm.samples import SampleLimit, draw_sample

CHUNK_BYTES, CHUNK_STRIDE = 256, 240

_FILTERS, _FILTER_BYTES, _HIDDEN = 32, 4, 16
_PADDING_ID = 256
_CHUNKS_PER_BLOCK = 8
_TEXTS_PER_STEP = 16
_LEARNING_RATE = 0.02


class QualityModel(NamedTuple):
    """Model weights. ``filters`` is indexed by (kernel offset, byte value, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def chunk_texts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one column per chunk, and the number of chunks per text.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """
    texts = Texts.of(strings)
    lengths = np.diff(texts.bounds)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_starts // CHUNK_STRIDE) + 1
    text_idx = counts_to_group_ids(chunk_counts)
    positions = (
        np.minimum(concat_ranges(0, chunk_counts) * CHUNK_STRIDE, last_starts[text_idx])
        + np.arange(CHUNK_BYTES)[:, None]
    )
    padded = np.append(texts.data, np.int16(_PADDING_ID))
    return (
        padded.take(
            np.where(
                positions < lengths[text_idx], texts.bounds[text_idx] + positions, -1
            )
        ),
        chunk_counts,
    )


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield activations indexed by (position, chunk, filter), in blocks of chunks that fit the CPU cache."""
    num_positions = CHUNK_BYTES - len(filters) + 1
    for start in range(0, chunks.shape[1], _CHUNKS_PER_BLOCK):
        block = chunks[:, start : start + _CHUNKS_PER_BLOCK].astype(np.intp)
        activations = filters[0].take(block[:num_positions], axis=0)
        for offset in range(1, len(filters)):
            activations += filters[offset].take(
                block[offset : offset + num_positions], axis=0
            )
        yield activations


def _forward_head(
    model: QualityModel, pooled: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations per chunk, their mean per text, and the predicted probabilities."""
    hidden = np.tanh(pooled @ model.hidden + model.hidden_bias)
    hidden_means = (
        np.add.reduceat(hidden, counts_to_offsets(chunk_counts)[:-1])
        / chunk_counts[:, None]
    )
    return (
        hidden,
        hidden_means,
        (1 + np.tanh((hidden_means @ model.output + model.output_bias) / 2)) / 2,
    )


def predict_probabilities(model: QualityModel, texts: pa.Array) -> np.ndarray:
    chunks, chunk_counts = chunk_texts(texts)
    pooled = np.concatenate(
        [activations.max(axis=0) for activations in _convolve(model.filters, chunks)]
    )
    return _forward_head(model, pooled, chunk_counts)[2]


def compute_gradients(
    model: QualityModel, texts: pa.Array, labels: np.ndarray
) -> QualityModel:
    """Return the gradients of the mean cross-entropy loss. Filter gradients flow only through each chunk's argmax."""
    chunks, chunk_counts = chunk_texts(texts)
    max_positions = np.concatenate(
        [activations.argmax(axis=0) for activations in _convolve(model.filters, chunks)]
    )
    offset, chunk_idx, filter_idx = np.ix_(
        range(len(model.filters)), *map(range, max_positions.shape)
    )
    weight_idx = np.ravel_multi_index(
        (offset, chunks[max_positions + offset, chunk_idx], filter_idx),
        model.filters.shape,
    )
    pooled = model.filters.take(weight_idx).sum(axis=0)
    hidden, hidden_means, probabilities = _forward_head(model, pooled, chunk_counts)

    grad_logits = (probabilities - labels) / len(labels)
    grad_hidden = (
        np.repeat(grad_logits / chunk_counts, chunk_counts)[:, None]
        * model.output
        * (1 - hidden**2)
    )
    grad_pooled = np.broadcast_to(grad_hidden @ model.hidden.T, weight_idx.shape)
    grad_filters = np.bincount(
        weight_idx.ravel(), grad_pooled.ravel(), model.filters.size
    ).reshape(model.filters.shape)
    return QualityModel(
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden_means,
        grad_logits.sum(keepdims=True),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    steps: int = 300,
) -> QualityModel:
    """Train the network with Adam on a sample of the labelled documents, capped by ``sample_limit``.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for high quality, 0 for low); other values and
    nulls are ignored. Sampling is class-balanced, and a document with both labels is an example of
    each class. If there is no labelled text, the model scores everything 0.5.
    """
    sample = draw_sample(
        docs, labels.select("doc_id", "label").filter("label IN (0, 1)"), sample_limit
    )
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy().astype(np.int64)
    rng = np.random.default_rng(0)
    model = QualityModel(
        filters=rng.normal(0, 0.1, (_FILTER_BYTES, _PADDING_ID + 1, _FILTERS)).astype(
            np.float32
        ),
        hidden=rng.normal(0, 0.1, (_FILTERS, _HIDDEN)),
        hidden_bias=np.zeros(_HIDDEN),
        output=np.zeros(_HIDDEN),
        output_bias=np.zeros(1),
    )
    sample_weights = 1 / np.bincount(targets)[targets]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(targets) else 0):
        batch_idx = rng.choice(
            len(targets), _TEXTS_PER_STEP, p=sample_weights / sample_weights.sum()
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, first_moment, second_moment, grad in zip(
            model,
            first_moments,
            second_moments,
            compute_gradients(model, texts.take(batch_idx), targets[batch_idx]),
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that the text is high quality, without a shuffle.

    A null or empty text is scored as a single chunk of padding.
    """
    return annotate(
        docs,
        lambda texts: to_struct_array(
            quality_score=predict_probabilities(model, texts).round(9)
        ),
        "quality_score DOUBLE",
    )
