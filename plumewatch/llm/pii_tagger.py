"""Character-level PII tagging with an LSTM-CRF over sliding windows."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from random import Random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plumewatch.llm import lstm_crf
from plumewatch.llm.pii_rules import KINDS, Span
from plumewatch.llm.pii_surrogates import generate_surrogate
from plumewatch.llm.ragged import lengths_to_offsets, run_offsets
from plumewatch.llm.training import Adam, Weights

WINDOW = 512
OVERLAP = 64

_TAG_BY_KIND = {kind: tag for tag, kind in enumerate((None, *KINDS))}
_STRIDE = WINDOW - OVERLAP
_MARGIN = OVERLAP // 2
_SPACE_SYMBOL = ord(" ")
_NON_ASCII_SYMBOL = 128
_WINDOWS_PER_BATCH = 512

_EMBEDDING_SIZE, _HIDDEN_SIZE = 7, 8
_PASSAGE, _PASSAGES_PER_STEP = 64, 48
_LEARNING_RATE = 0.012

# A (symbols, tags) pair, each with one byte per character.
Passage = tuple[bytes, bytes]


@dataclass(frozen=True)
class Tagger:
    """A trained LSTM-CRF tagger with about two thousand parameters."""

    weights: Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict PII spans over the full length of each text."""
        windows_by_text = [_split_into_windows(text) for text in texts]
        windows = np.concatenate(windows_by_text)
        batches = np.array_split(windows, math.ceil(len(windows) / _WINDOWS_PER_BATCH))
        tags = np.concatenate(
            [lstm_crf.decode(self.weights, batch.T.copy()).T for batch in batches]
        )
        offsets = lengths_to_offsets(list(map(len, windows_by_text)))[1:-1]
        return [
            (
                _tags_to_spans(merge_window_tags(decoded)[_MARGIN:][: len(text)])
                if decoded.any()
                else []
            )
            for text, decoded in zip(texts, np.split(tags, offsets), strict=True)
        ]


def merge_window_tags(window_tags: np.ndarray) -> np.ndarray:
    """Merge the tags of a text's overlapping windows into a single sequence.

    Adjacent windows are spliced where their tags agree, as close as possible to the middle of the
    overlap, where both have the most context. This keeps spans longer than the overlap intact.
    """
    centre_distance = np.abs(np.arange(OVERLAP) - _MARGIN)
    is_mismatch = window_tags[:-1, _STRIDE:] != window_tags[1:, :OVERLAP]
    splice_points = (centre_distance + OVERLAP * is_mismatch).argmin(axis=1)
    starts = [0, *splice_points]
    ends = [*(splice_points + _STRIDE), WINDOW]
    return np.concatenate(
        [tags[a:b] for tags, a, b in zip(window_tags, starts, ends, strict=True)]
    )


def extract_passages(text: str, spans: Iterable[Span]) -> Iterator[Passage]:
    """Yield one training passage centred on each span, then all passages without spans."""
    symbols = np.pad(_encode_symbols(text), _PASSAGE, constant_values=_SPACE_SYMBOL)
    tags = np.zeros_like(symbols)
    positive_starts = []
    for kind, start, end in spans:
        if kind not in KINDS or not 0 <= start < end <= len(text):
            raise ValueError(
                f"{kind}:{start}:{end} is no span of a text of {len(text)} characters"
            )
        tags[_PASSAGE + start : _PASSAGE + end] = _TAG_BY_KIND[kind]
        positive_starts.append((_PASSAGE + start + end) // 2)
    chunk_starts = range(_PASSAGE // 2, _PASSAGE + len(text), _PASSAGE)
    for start in positive_starts + [
        i for i in chunk_starts if not tags[i : i + _PASSAGE].any()
    ]:
        yield symbols[start : start + _PASSAGE].tobytes(), tags[
            start : start + _PASSAGE
        ].tobytes()


def fit(
    passages: Sequence[Passage], steps: int, surrogate_rate: float, seed: int = 0
) -> Tagger:
    """Train a tagger, injecting synthetic values into negative passages at ``surrogate_rate``."""
    rng = Random(seed)
    positives = [passage for passage in passages if any(passage[1])]
    negatives = [passage for passage in passages if not any(passage[1])] or list(
        extract_passages("", [])
    )

    def sample_passage() -> Passage:
        if positives and rng.random() < 0.15:
            return rng.choice(positives)
        passage = rng.choice(negatives)
        return (
            _inject_surrogate(passage[0], rng)
            if rng.random() < surrogate_rate
            else passage
        )

    weights = _init_weights(np.random.default_rng(seed))
    optimizer = Adam(weights, _LEARNING_RATE, steps)
    for _ in range(steps):
        symbols, tags = (
            np.frombuffer(b"".join(parts), np.uint8).reshape(-1, _PASSAGE).T
            for parts in zip(
                *(sample_passage() for _ in range(_PASSAGES_PER_STEP)), strict=True
            )
        )
        _, gradients = lstm_crf.loss_and_gradients(weights, symbols, tags)
        # Clip the global norm to 1, since recurrent networks are prone to exploding gradients.
        norm = math.hypot(
            *(np.linalg.norm(gradient) for gradient in gradients.values())
        )
        optimizer.step(
            {name: gradient / max(norm, 1) for name, gradient in gradients.items()}
        )
    return Tagger(weights)


def _init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the weights with similar embeddings within each character class.

    This saves the model from learning each digit or letter separately.
    """
    embeddings = rng.normal(0, 1, (_NON_ASCII_SYMBOL + 1, _EMBEDDING_SIZE))
    lowercase = string.ascii_lowercase + chr(_NON_ASCII_SYMBOL)
    for char_class in (
        lowercase,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
    ):
        rows = _encode_symbols(char_class)
        embeddings[rows] = embeddings[rows[0]] + 0.05 * embeddings[rows]
    return lstm_crf.init_weights(embeddings, _HIDDEN_SIZE, len(_TAG_BY_KIND), rng)


def _inject_surrogate(symbols: bytes, rng: Random) -> Passage:
    parts = generate_surrogate(rng)
    value = "".join(text for _, text in parts).encode()
    tags = b"".join(bytes([_TAG_BY_KIND[kind]]) * len(text) for kind, text in parts)
    offset = rng.randint(0, _PASSAGE - len(value))
    augmented = symbols[:offset] + value + symbols[offset + len(value) :]
    return augmented, (bytes(offset) + tags).ljust(_PASSAGE, b"\0")


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(code_points, _NON_ASCII_SYMBOL).astype(np.uint8)


def _split_into_windows(text: str) -> np.ndarray:
    n_windows = max(1, math.ceil(len(text) / _STRIDE))
    padded = np.full(n_windows * _STRIDE + OVERLAP, _SPACE_SYMBOL, np.uint8)
    padded[_MARGIN : _MARGIN + len(text)] = _encode_symbols(text)
    return sliding_window_view(padded, WINDOW)[::_STRIDE]


def _tags_to_spans(tags: np.ndarray) -> list[Span]:
    runs = pairwise(run_offsets(tags).tolist())
    return [
        Span(KINDS[tags[start] - 1], start, end) for start, end in runs if tags[start]
    ]
