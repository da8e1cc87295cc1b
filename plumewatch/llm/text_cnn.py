"""A convolutional text classifier over hashed word embeddings.

Each word vector is the sum of two embeddings, looked up by the hashes of the word and its stem. As
in the two-channel model of Kim, "Convolutional neural networks for sentence classification" (2014),
some dimensions are static: they hold the positive-class log-odds ratios of the word and the stem.
Max pooling backpropagates to only a few words of a long text, and without the static channel it
would select the wrong ones.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumewatch.llm.ragged import hash_strings, run_offsets, split_words
from plumewatch.llm.training import Adam, Weights

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 12
EMBEDDING_DIM = 10
STEM_LENGTH = 5
MAX_EMBEDDINGS = 1 << 18

_STATIC_DIMS = 2
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters share one matrix sized for the widest window; narrower filters are masked.
_WIDTH_OF_FILTER = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_DIM) < _WIDTH_OF_FILTER[:, None]
)
_WORDS_PER_MATMUL = 8192
_TEXTS_PER_CHUNK = 500
_TRAIN_BATCH_SIZE = 32
_SMOOTHING_PSEUDOCOUNT = 20
# Probability of training on a text's stems only, to simulate out-of-vocabulary word forms.
_WORD_DROPOUT_RATE = 0.1
_FILTER_RATE, _EMBEDDING_RATE = 0.01, 0.002
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class TextCnn:
    """A trained model. Hash ``keys[i]`` maps to ``embeddings`` row ``i + 1``, unknown hashes to 0."""

    keys: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        hashes, codes_by_text = _hash_words(texts)
        word_vectors = self.embeddings[_lookup_embedding_rows(hashes, self.keys)].sum(
            axis=1
        )
        logits = [
            _forward(self.weights, word_vectors[codes])[0] for codes in codes_by_text
        ]
        return _sigmoid(np.array(logits, np.float64))


def fit(
    texts: pa.Array, labels: Sequence[int], steps: int = 500, seed: int = 0
) -> TextCnn:
    """Train on texts labelled 0 or 1. If a class is missing, predict the smoothed label mean."""
    rng = np.random.default_rng(seed)
    labels = np.array(labels, int)
    weights = {
        "filters": np.float32(rng.normal(0, 0.3, _FILTER_MASK.shape) * _FILTER_MASK),
        "filter_bias": np.zeros(len(_FILTER_MASK), np.float32),
        "output": np.zeros(len(_FILTER_MASK), np.float32),
        "bias": np.array(
            np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)), np.float32
        ),
    }
    if labels.all() or not labels.any():
        return TextCnn(
            np.zeros(0, np.uint64), np.zeros((1, EMBEDDING_DIM), np.float32), weights
        )

    keys, rows_by_text = _index_texts(texts)
    counts = np.zeros((2, len(keys) + 1))
    for rows, label in zip(rows_by_text, labels, strict=True):
        counts[label, rows] += 1
    # Train on leave-one-out counts to avoid target leakage: an unseen text's label is not counted.
    static = [
        _build_static_embeddings(keys, counts - np.c_[one_hot], labels.mean())
        for one_hot in np.eye(2)
    ]
    learned = np.zeros((len(keys) + 1, EMBEDDING_DIM), np.float32)

    optimizer = Adam(weights, _FILTER_RATE, steps)
    for batch_indices in rng.integers(len(labels), size=(steps, _TRAIN_BATCH_SIZE)):
        batch_grads = dict.fromkeys(weights, 0.0)
        for text_index in batch_indices:
            rows = rows_by_text[text_index].T
            label = labels[text_index]
            if rng.random() < _WORD_DROPOUT_RATE:
                rows = rows[1:]
            vectors = (
                static[label].take(rows, axis=0) + learned.take(rows, axis=0)
            ).sum(axis=0)
            weight_grads, vector_grads = compute_gradients(weights, vectors, label)
            batch_grads = {
                name: batch_grads[name] + weight_grads[name] for name in weights
            }
            pooled = np.flatnonzero(vector_grads[:, -1])
            learned[rows[:, pooled], _STATIC_DIMS:] -= (
                _EMBEDDING_RATE * vector_grads[pooled, _STATIC_DIMS:]
            )
            learned[0] = 0
        optimizer.step(batch_grads)
    return TextCnn(
        keys, learned + _build_static_embeddings(keys, counts, labels.mean()), weights
    )


def compute_gradients(
    weights: Weights, vectors: np.ndarray, label: int
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of one text's log loss with respect to the weights and word vectors."""
    logit, features, windows = _forward(weights, vectors)
    error = _sigmoid(logit) - label
    feature_grads = error * weights["output"] * (features > 0)
    padded = _pad_vectors(vectors)
    vector_grads = np.zeros_like(padded)
    window_grads = feature_grads[:, None] * weights["filters"]
    np.add.at(
        vector_grads, windows, window_grads.reshape(*windows.shape, EMBEDDING_DIM)
    )
    weight_grads = {
        "filters": feature_grads[:, None]
        * padded[windows].reshape(len(windows), -1)
        * _FILTER_MASK,
        "filter_bias": feature_grads,
        "output": error * features,
        "bias": error,
    }
    return weight_grads, vector_grads[: len(vectors)]


def _forward(
    weights: Weights, vectors: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a text's logit, its max-pooled features, and the word positions behind each feature."""
    padded = _pad_vectors(vectors)
    filters = weights["filters"]
    running_max = np.full(len(filters), -np.inf)
    positions = np.zeros(len(filters), int)
    for start in range(0, len(vectors) + 1, _WORDS_PER_MATMUL):
        stop = min(start + _WORDS_PER_MATMUL, len(vectors) + 1)
        responses = (
            filters
            @ np.hstack(
                [padded[start + i : stop + i] for i in range(_MAX_FILTER_WIDTH)]
            ).T
        )
        chunk_max = responses.max(axis=1)
        positions = np.where(
            chunk_max > running_max, start + responses.argmax(axis=1), positions
        )
        running_max = np.maximum(running_max, chunk_max)
    features = np.maximum(running_max + weights["filter_bias"], 0)
    logit = features @ weights["output"] + weights["bias"]
    return logit, features, positions[:, None] + np.arange(_MAX_FILTER_WIDTH)


def _pad_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [vectors, np.zeros((_MAX_FILTER_WIDTH, EMBEDDING_DIM), vectors.dtype)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary's word (even) and stem (odd) hashes, and each text's word indices."""
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    tokenized = split_words(pa.array(cleaned, pa.binary()).view(pa.string()))
    words = pc.utf8_lower(tokenized.vocabulary)
    stems = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH).dictionary_encode()
    hashes = np.c_[
        hash_strings(words) * 2, hash_strings(stems.dictionary)[stems.indices] * 2 + 1
    ]
    return hashes, np.split(tokenized.codes, tokenized.offsets[1:-1])


def _lookup_embedding_rows(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    rows = keys.searchsorted(hashes, side="right").astype(np.int32)
    return rows * (np.insert(keys, 0, 0)[rows] == hashes)


def _index_texts(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the top hashes by document frequency (minimum 2), and each text's embedding rows."""
    chunk_starts = range(0, len(texts), _TEXTS_PER_CHUNK)
    chunks = [
        _hash_words(texts.slice(start, _TEXTS_PER_CHUNK)) for start in chunk_starts
    ]
    keys = np.concatenate([hashes for hashes, _ in chunks], axis=None)
    keys.sort()
    keys = keys[run_offsets(keys)[:-1]]
    doc_freq = np.zeros(len(keys), np.int32)
    for hashes, codes_by_text in chunks:
        key_indices = keys.searchsorted(hashes)
        for codes in codes_by_text:
            doc_freq[key_indices[codes]] += 1
    top_indices = np.argsort(-doc_freq, kind="stable")[
        : min(MAX_EMBEDDINGS, np.sum(doc_freq > 1))
    ]
    keys = np.sort(keys[top_indices])

    rows_by_text = []
    for hashes, codes_by_text in chunks:
        rows = _lookup_embedding_rows(hashes, keys)
        rows_by_text += [rows[codes] for codes in codes_by_text]
    return keys, rows_by_text


def _build_static_embeddings(
    keys: np.ndarray, counts: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Build embeddings holding only smoothed log-odds ratios: dimension 0 for words, 1 for stems."""
    prior = _SMOOTHING_PSEUDOCOUNT * np.c_[[1 - positive_rate, positive_rate]]
    negative, positive = np.log1p(counts[:, 1:].clip(min=0) / prior)
    embeddings = np.zeros((len(keys) + 1, EMBEDDING_DIM), np.float32)
    embeddings[np.arange(1, len(embeddings)), keys % 2] = positive - negative
    return embeddings
