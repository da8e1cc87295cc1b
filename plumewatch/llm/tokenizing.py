"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plumewatch.llm.ragged import lengths_to_offsets, concat_ranges, split_words

_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 120
_WORDS_PER_CALL = 200
_ID_BYTES = 4


class BatchTokenizer:
    """Encodes batches of texts without padding, truncation or added special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, along with per-text offsets."""
        encoded = list(map(self._ids_of, texts.to_pylist()))
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but encode each distinct word once and cache the result.

        The tokenizer must drop whitespace and never merge a letter with a period or comma.
        """
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = split_words(_separate_punctuation(texts))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, vocabulary))
        cache_misses = [
            word for word, ids in zip(vocabulary, packed, strict=True) if ids is None
        ]
        for _, group in groupby(sorted(cache_misses, key=str.isalpha), str.isalpha):
            while chunk := list(islice(group, _WORDS_PER_CALL)):
                self._learn(chunk)

        packed = [
            ids or self._known[word]
            for word, ids in zip(vocabulary, packed, strict=True)
        ]
        token_counts = np.fromiter(map(len, packed), np.int64, len(packed)) // _ID_BYTES
        lengths = token_counts[words.codes]
        indices = concat_ranges(lengths_to_offsets(token_counts)[words.codes], lengths)
        ids = np.frombuffer(b"".join(packed), np.uint32)[indices]
        return ids, lengths_to_offsets(lengths)[words.offsets]

    def _learn(self, words: list[str]) -> None:
        ids, ends = self._encode_as_one_text(words) or self._encode_separately(words)
        packed = ids.tobytes()
        byte_ranges = pairwise([0, *(ends * _ID_BYTES).tolist()])
        self._known.update(
            zip(words, (packed[start:end] for start, end in byte_ranges), strict=True)
        )
        self._known_bytes += (
            len(packed) + sum(map(len, words)) + _ENTRY_BYTES * len(words)
        )

    def _encode_as_one_text(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Fast path: encode the joined words and split on end-of-word suffixes, or return None."""
        if self._ends_word.any() and all(map(str.isalpha, words)):
            ids = self._ids_of(" ".join(words))
            if len(ends := np.flatnonzero(self._ends_word[ids]) + 1) == len(words):
                return ids, ends
        return None

    def _encode_separately(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), side="right")
        return np.array(encoding.ids, np.uint32), ends

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> BatchTokenizer:
    """Build the tokenizer once per worker, so its word cache is reused across tasks."""
    return BatchTokenizer(definition)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a period or comma to reduce word cardinality."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    offsets = lengths_to_offsets(list(map(len, encoded)))
    buffers = np.int32(offsets + positions.searchsorted(offsets)), np.insert(
        data, positions, ord(" ")
    )
    return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
