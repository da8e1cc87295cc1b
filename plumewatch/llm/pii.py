"""PII detection and redaction, using exact rules and a character-level tagger for the rest."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, make_valid_utf8, xxhash64

from plumewatch.llm import pii_tagger
from plumewatch.llm.batches import Batches, map_batches, map_column
from plumewatch.llm.columns import named, sanitized_text
from plumewatch.llm.pii_rules import Span, add_tagged, rule_spans
from plumewatch.llm.pii_tagger import Tagger
from plumewatch.llm.training import hash_sample
from plumewatch.storage.scratch import materialize

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def label_by_rules(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Sample documents by id and return their ``text`` and rule-based ``spans``.

    Use the result as training data when no manual labels are available.
    """
    sampled_ids = broadcast(hash_sample(docs.select("doc_id").dropna(), max_documents))
    sample = docs.join(sampled_ids, "doc_id", "left_semi").select(
        sanitized_text().alias("text")
    )

    def label_batch(texts: pa.Array) -> list[list[list[Span]]]:
        return [list(map(rule_spans, texts.to_pylist()))]

    # Materialize because two Python UDFs in one task would double the workers on each executor.
    return materialize(
        map_column(sample, col("text"), label_batch, f"spans {_SPANS_TYPE}", ["text"])
    )


def train_tagger(
    labelled_docs: DataFrame,
    *,
    max_passages: int = 20_000,
    steps: int = 600,
    surrogate_rate: float = 0.85,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (kind, start, end in code points).

    Samples up to ``max_passages`` distinct short passages, preferring those with spans. Synthetic
    values are injected into the others with probability ``surrogate_rate``, to cover formats missing
    from the labels. Null texts and span lists are treated as empty. If the input is empty, the
    tagger is trained on synthetic values only.
    """

    def split_into_passages(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            spans = [Span(**span) for span in row["spans"] or []]
            symbols, tags = zip(
                *pii_tagger.extract_passages(row["text"], spans), strict=True
            )
            has_tags = list(map(any, tags))
            yield pa.record_batch(
                {"symbols": symbols, "tags": tags, "tagged": has_tags}
            )

    input_df = labelled_docs.select(sanitized_text().alias("text"), "spans")
    passages = (
        map_batches(
            input_df, split_into_passages, "symbols binary, tags binary, tagged boolean"
        )
        .distinct()
        .orderBy(desc("tagged"), xxhash64("symbols", "tags"))
        .take(max_passages)
    )
    sample = [(bytes(row.symbols), bytes(row.tags)) for row in passages]
    return pii_tagger.fit(sample, steps, surrogate_rate)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Detect PII and return ``keep_cols``, the rule-based ``base_spans`` and the combined ``spans``.

    Spans are sorted by kind, then start. The tagger processes the full text regardless of length,
    without a shuffle. Its spans are added if they pass validation and overlap no rule-based span.
    Null and empty texts have no spans. Rows are processed independently, even with null or
    duplicate ids. Output columns replace any ``keep_cols`` of the same name.
    """

    def detect_spans(texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        return _find_spans(texts.to_pylist(), tagger)

    return map_column(
        docs,
        sanitized_text(),
        detect_spans,
        f"base_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}",
        keep_cols,
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace the spans that :func:`find_personal_data` detects with placeholders like ``[EMAIL]``.

    All rows and columns are retained. Overlapping spans are merged and use the first span's
    placeholder. A null text stays null.
    """

    def mask_batch(batch: pa.Array) -> list[list[str | None]]:
        texts = batch.to_pylist()
        _, spans_by_text = _find_spans([text or "" for text in texts], tagger)
        return [
            [
                text and _mask_spans(text, spans)
                for text, spans in zip(texts, spans_by_text, strict=True)
            ]
        ]

    masked = map_column(
        docs, make_valid_utf8("text"), mask_batch, "text string", docs.columns
    )
    return masked.select(*map(named, docs.columns))


def _find_spans(
    texts: list[str], tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    base_spans = list(map(rule_spans, texts))
    return base_spans, list(map(add_tagged, texts, base_spans, tagger.spans(texts)))


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
