"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter
maps to a random +1/-1 vector. A trigram is the element-wise product of its letter vectors, each
rotated by its position, and a text or language is the sum of its trigram vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from plumewatch.llm.batches import Batches, map_batches, map_column
from plumewatch.llm.columns import sanitized_text
from plumewatch.llm.ragged import run_offsets

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_TEXTS_PER_MATMUL = 256
_TRIGRAMS_PER_MATMUL = 512
_ROTATION_BYTES = 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted languages and their unit-length prototype vectors."""

    languages: list[str]
    prototypes: np.ndarray


def fit_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype vector per ``lang`` from the full text of every row.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count each time. Each
    task pre-aggregates its own rows, so a dominant language does not cause skew.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")

    def sum_by_language(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in _split_into_chunks(batch):
                langs = chunk["lang"].dictionary_encode()
                sums, _ = sum_trigram_vectors(
                    chunk["text"].to_pylist(), np.asarray(langs.indices), dimensions
                )
                yield pa.record_batch({"lang": langs.dictionary, "vector": list(sums)})

    labelled = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    rows = (
        map_batches(labelled, sum_by_language, "lang string, vector array<double>")
        .select("lang", posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias("vector")
        )
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors_by_lang = dict(sorted(row for row in rows if any(row.vector)))
    vectors = np.array(list(vectors_by_lang.values())).reshape(-1, dimensions)
    return LanguageProfiles(list(vectors_by_lang), _l2_normalize(vectors))


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, the nearest language ``lang_pred`` and its cosine similarity ``score``.

    Prediction uses only the text, in full, and needs no shuffle. Negative scores are clipped to 0
    and ties are broken alphabetically. Texts that are null or have no letters get ``und`` with
    score 0, as do all texts if ``profiles`` is empty. Rows are classified independently, even with
    null or duplicate ids. Output columns replace any ``keep_cols`` of the same name.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def classify(texts: pa.Array) -> list[np.ndarray]:
        predictions = [
            _predict_languages(chunk.to_pylist(), broadcast_profiles.value)
            for chunk in _split_into_chunks(texts)
        ]
        return [np.concatenate(column) for column in zip(*predictions, strict=True)]

    return map_column(
        docs, sanitized_text(), classify, "lang_pred string, score double", keep_cols
    )


def sum_trigram_vectors(
    texts: list[str], groups: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram vector sum and trigram count per group of texts. Group ids start at 0."""
    alphabet, trigrams, trigram_groups, counts = _count_trigrams(texts, groups)
    letter_vectors = np.array([_letter_bits(letter, dimensions) for letter in alphabet])
    rotated = [
        np.roll(letter_vectors, shift * _ROTATION_BYTES, axis=1) for shift in (2, 1, 0)
    ]
    offsets = run_offsets(trigrams)

    # A set bit encodes -1, so the element-wise product is an XOR.
    negative_counts = np.zeros((groups.max() + 1, dimensions))
    for start in range(0, len(offsets) - 1, _TRIGRAMS_PER_MATMUL):
        chunk_offsets = offsets[start : start + _TRIGRAMS_PER_MATMUL + 1]
        a, b, c = np.unravel_index(trigrams[chunk_offsets[:-1]], (len(alphabet),) * 3)
        vectors = np.unpackbits(rotated[0][a] ^ rotated[1][b] ^ rotated[2][c], axis=1)
        entries = slice(chunk_offsets[0], chunk_offsets[-1])
        count_matrix = np.zeros((len(negative_counts), len(vectors)), np.float32)
        count_matrix[
            trigram_groups[entries],
            np.arange(len(vectors)).repeat(np.diff(chunk_offsets)),
        ] = counts[entries]
        negative_counts += count_matrix @ vectors.astype(np.float32)
    totals = np.bincount(trigram_groups, counts, len(negative_counts))
    return totals[:, None] - 2 * negative_counts, totals


def _count_trigrams(
    texts: list[str], groups: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and parallel trigram, group and count arrays, sorted by trigram.

    Letters are lowercased and other characters become spaces. One trigram is centred on each letter.
    """
    code_points = np.frombuffer(f" {' '.join(texts)}  ".encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized_chars = [
        char.lower()[0] if char.isalpha() else " "
        for char in map(chr, unique_code_points)
    ]
    alphabet, alphabet_indices = np.unique(normalized_chars, return_inverse=True)
    size = len(alphabet)
    group_count = int(groups.max()) + 1

    key_type = np.promote_types(np.min_scalar_type(size**3 * group_count), np.uint32)
    char_id_lookup = np.zeros(unique_code_points[-1] + 1, key_type)
    char_id_lookup[unique_code_points] = alphabet_indices
    char_ids = char_id_lookup[code_points]
    trigram_groups = np.repeat(
        groups.astype(key_type), [len(text) + 1 for text in texts]
    )
    keys = (
        (char_ids[:-2] * size + char_ids[1:-1]) * size + char_ids[2:]
    ) * group_count + trigram_groups
    # The space sorts first in the alphabet, so its id is 0.
    keys = np.sort(keys[char_ids[1:-1] > 0])
    offsets = run_offsets(keys)
    trigrams, trigram_groups = np.divmod(
        keys[offsets[:-1]].astype(np.int64), group_count
    )
    return alphabet.tolist(), trigrams, trigram_groups, np.diff(offsets)


def _letter_bits(letter: str, dimensions: int) -> np.ndarray:
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
    )


def _predict_languages(
    texts: list[str], profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    if not profiles.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    vectors, trigram_counts = sum_trigram_vectors(
        texts, np.arange(len(texts)), profiles.prototypes.shape[1]
    )
    similarities = np.einsum("td,ld->tl", _l2_normalize(vectors), profiles.prototypes)
    nearest = np.array(profiles.languages)[similarities.argmax(axis=1)]
    return np.where(trigram_counts > 0, nearest, UNDETERMINED), similarities.max(
        axis=1
    ).clip(0, 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


def _split_into_chunks(rows: pa.Array | pa.RecordBatch) -> list:
    return [
        rows.slice(start, _TEXTS_PER_MATMUL)
        for start in range(0, len(rows), _TEXTS_PER_MATMUL)
    ]
