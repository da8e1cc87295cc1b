"""Document toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    map_from_arrays,
    max_by,
    octet_length,
    struct,
    try_divide,
    xxhash64,
)

from plumewatch.llm import text_cnn
from plumewatch.llm.batches import map_column
from plumewatch.llm.columns import sanitized_text
from plumewatch.llm.language import MAX_LANGUAGES
from plumewatch.llm.training import hash_sample
from plumewatch.storage.scratch import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 100


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_label: int = 5000,
    max_bytes: int = 48 << 20,
    steps: int = 500,
) -> text_cnn.TextCnn:
    """Train a classifier to predict ``labels.toxic`` on a bounded sample of untruncated texts.

    Samples up to ``max_per_label`` ids per label by hash, deduplicates their texts and keeps as
    many as fit in ``max_bytes``. Labels other than 0 and 1, and labels with no matching document,
    are ignored. If either class is missing, the classifier returns a constant score.
    """
    non_null_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    clean, toxic = (
        hash_sample(non_null_labels.filter(non_null_labels.toxic == y), max_per_label)
        for y in (0, 1)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    with scratch_scope():
        examples = materialize(
            texts.join(broadcast(clean.union(toxic)), "doc_id")
            .select(xxhash64("text", "toxic").alias("key"), "text", "toxic")
            .distinct()
        )
        sizes = examples.select("key", octet_length("text").alias("bytes"))
        cumulative_sizes = sizes.select(
            "key", F.sum("bytes").over(Window.orderBy("key")).alias("bytes")
        )
        cutoff_key = (
            cumulative_sizes.filter(col("bytes") <= max_bytes)
            .agg(F.max("key"))
            .first()[0]
        )
        sample = examples.filter(col("key") <= cutoff_key).orderBy("key").toArrow()
    return text_cnn.fit(sample["text"], sample["toxic"].to_pylist(), steps)


def score_documents(
    docs: DataFrame,
    classifier: text_cnn.TextCnn,
    keep_cols: Sequence[str] = ("doc_id", "lang"),
) -> DataFrame:
    """Return ``keep_cols`` and a toxicity ``score`` from 0 to 1 for each row, without a shuffle.

    The score depends only on the text, which is never truncated. Null text is scored as an empty
    string. Rows are scored independently, including those with null or duplicate ids. A ``score``
    column in ``keep_cols`` is overwritten.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)
    return map_column(
        docs,
        sanitized_text(),
        lambda texts: [broadcast_classifier.value.score(texts)],
        "score double",
        keep_cols,
    )


def calibrate_thresholds(scored: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Return the threshold that maximizes F1 for each ``lang`` with at least one toxic label.

    Thresholds are evaluated on all labelled rows in steps of 0.01, with ties broken by distance
    from the default. Including the classifier's training labels makes F1 slightly optimistic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    histogram = (
        scored.select(
            "doc_id", "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
        )
        .dropna()
        .join(valid_labels, "doc_id")
        .groupBy("lang", "bin")
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("rows"))
    )
    flagged = (col("bin") >= col("step")).cast("int")
    true_positives = F.sum(flagged * col("toxic"))
    predicted_positives = F.sum(flagged * col("rows"))
    f1 = try_divide(2 * true_positives, predicted_positives + F.sum("toxic"))
    threshold = col("step") / _THRESHOLD_STEPS
    ranking_key = struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "step")
    best_thresholds = (
        histogram.withColumn("step", explode(lit(list(range(1, _THRESHOLD_STEPS)))))
        .groupBy("lang", "step")
        .agg(f1.alias("f1"))
        .filter(col("f1") > 0)
        .groupBy("lang")
        .agg(max_by(threshold, ranking_key))
        .take(MAX_LANGUAGES + 1)
    )
    if len(best_thresholds) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return dict(best_thresholds)


def flag_toxic(scored: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Add or replace the ``threshold`` and ``flagged`` (``score >= threshold``) columns.

    Null or unlisted languages fall back to the default threshold.
    """
    threshold_by_language = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit(list(thresholds.values())).cast("array<double>"),
    )
    threshold = coalesce(threshold_by_language[col("lang")], lit(DEFAULT_THRESHOLD))
    return scored.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )
