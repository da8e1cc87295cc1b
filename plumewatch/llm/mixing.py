"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a table of labelled documents, gives each document a
posterior over the domains. A document sampled at rate ``r`` is expected to add ``r * tokens *
posterior`` tokens to each domain, and projected gradient descent fits the rates to the targets.
Only built-in Spark functions are used, and the driver collects just one value per domain.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from plumewatch.llm.columns import (
    hash_bucket,
    hint_shuffle_hash,
    sanitized_text,
    extract_words,
)
from plumewatch.storage.scratch import materialize

# Together these limit the broadcast classifier to 32 MB.
WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64

_SMOOTHING = 0.1
_STEPS_PER_CHECKPOINT = 10
_SAMPLING_BUCKETS = 1 << 40

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain.

    ``rates`` has one row per document: ``doc_id``, ``n_tokens``, the most likely ``domain``, the
    ``posteriors`` by domain, ``rate``, and ``copies`` (the rate after seeded stochastic rounding).
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    *,
    budget: float = 1.0,
    max_rate: float = 4.0,
    max_labelled: int = 20_000,
    max_steps: int = 100,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Mixture:
    """Fit rates in ``[0, max_rate]`` that allocate ``budget`` times total tokens by ``weights``.

    ``labels`` has ``doc_id`` and ``domain`` columns. The classifier trains on at most
    ``max_labelled`` of its rows, sampled by hash; all documents are classified and fitted. Tokens
    are words. A learned domain missing from ``weights`` gets weight 0, and the weights of unseen
    domains are redistributed. Infeasible targets are matched as closely as the bounds allow. The
    fit converges when a step changes no domain by more than ``tolerance`` times total tokens.

    Label rows containing nulls are ignored. If no learned domain has a positive weight, all rates
    equal the budget, capped at ``max_rate``. Null and empty texts have no tokens, no domain and
    rate 0. Rows with the same id, including null, are treated as one document containing all their
    words. Other columns are ignored.
    """
    if min([budget, max_rate, *weights.values()]) < 0:
        raise ValueError("weights, budget and max_rate must not be negative")
    domains, word_scores = _train_classifier(docs, labels, max_labelled)
    classified = materialize(_classify(docs, word_scores, len(domains)))
    available = _sum_tokens_by_domain(
        classified.withColumn("rate", lit(1.0)), len(domains)
    )

    initial_rate = float(min(budget, max_rate))
    rates = classified.withColumn("rate", lit(initial_rate))
    targets = expected = [initial_rate * tokens for tokens in available]
    if total_weight := sum(weights.get(domain, 0) for domain in domains):
        targets = [
            budget * sum(available) * weights.get(d, 0) / total_weight for d in domains
        ]
        rates, expected = _optimize_rates(
            rates, available, targets, max_rate, max_steps, tolerance
        )
    else:
        _log.warning(
            "no labelled document is of a weighted domain, so all rates are equal"
        )
    return Mixture(
        _format_rates(rates, domains, seed),
        dict(zip(domains, targets, strict=True)),
        dict(zip(domains, expected, strict=True)),
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the mixture's ``copies`` count for its id."""
    copy_counts = mixture.rates.filter(col("copies") > 0).select("doc_id", "copies")
    packed = docs.select(struct("*").alias("row"))
    joined = packed.join(
        hint_shuffle_hash(copy_counts), col("row.doc_id").eqNullSafe(col("doc_id"))
    )
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _explode_word_buckets(docs: DataFrame, key_col: str) -> DataFrame:
    """Return one row per word with its hash ``bucket``, or a null bucket for a text with no words."""
    words = docs.select(
        key_col, explode_outer(extract_words(sanitized_text())).alias("word")
    )
    bucket = when(col("word").isNotNull(), hash_bucket(WORD_BUCKETS, "word"))
    return words.select(key_col, bucket.alias("bucket"))


def _train_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> tuple[list[str], DataFrame]:
    """Train naive Bayes and return the domains and each word bucket's log-probability per domain."""
    sample = (
        labels.select("doc_id", col("domain").cast("string"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id", "domain")
        .limit(max_labelled)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    counts = materialize(
        _explode_word_buckets(examples, "domain")
        .dropna()
        .groupBy("domain", "bucket")
        .count()
    )
    domain_totals = dict(counts.groupBy("domain").sum("count").take(MAX_DOMAINS + 1))
    if len(domain_totals) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")

    def log_probability(domain: str) -> Column:
        word_count = F.sum(when(col("domain") == domain, col("count")).otherwise(0))
        return log(
            (1 - _SMOOTHING) * word_count / domain_totals[domain]
            + _SMOOTHING / WORD_BUCKETS
        )

    domains = sorted(domain_totals)
    scores = _to_double_array([log_probability(domain) for domain in domains])
    return domains, counts.groupBy("bucket").agg(scores.alias("scores"))


def _classify(docs: DataFrame, word_scores: DataFrame, domain_count: int) -> DataFrame:
    sums = [coalesce(F.sum(col("scores")[d]), lit(0.0)) for d in range(domain_count)]
    scored = (
        _explode_word_buckets(docs, "doc_id")
        .join(broadcast(word_scores), "bucket", "left")
        .groupBy("doc_id")
        .agg(count("bucket").alias("n_tokens"), _to_double_array(sums).alias("scores"))
    )
    # Words are not independent, so without temperature scaling posteriors would saturate at 0 or 1.
    temperature = sqrt(greatest("n_tokens", lit(1)))
    odds = transform(
        "scores", lambda score: exp((score - array_max("scores")) / temperature)
    )
    total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    return scored.withColumn("odds", odds).select(
        "doc_id", "n_tokens", transform("odds", lambda x: x / total).alias("shares")
    )


def _optimize_rates(
    rates: DataFrame,
    available: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    max_steps: int,
    tolerance: float,
) -> tuple[DataFrame, list[float]]:
    """Minimise the sum of ``(expected - target) ** 2 / available`` over the domains.

    Dividing each document's gradient by its token count bounds the curvature at 1 for any corpus,
    so a unit step never overshoots and no line search is needed.
    """
    expected = _sum_tokens_by_domain(rates, len(targets))
    for step in range(1, max_steps + 1):
        gradient = sum(
            col("shares")[d] * ((expected[d] - target) / max(available[d], 1.0))
            for d, target in enumerate(targets)
        )
        projected = least(greatest(col("rate") - gradient, lit(0.0)), lit(max_rate))
        rates = rates.withColumn("rate", projected)
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates)
        previous, expected = expected, _sum_tokens_by_domain(rates, len(targets))
        if math.dist(previous, expected) <= tolerance * sum(available):
            break
    else:
        _log.warning("the rates were still moving after %d steps", max_steps)
    return rates, expected


def _sum_tokens_by_domain(rates: DataFrame, domain_count: int) -> list[float]:
    expected_tokens = col("rate") * col("n_tokens")
    sums = _to_double_array(
        [F.sum(expected_tokens * col("shares")[d]) for d in range(domain_count)]
    )
    return [tokens or 0.0 for tokens in rates.agg(sums).first()[0]]


def _format_rates(rates: DataFrame, domains: list[str], seed: int) -> DataFrame:
    domain_names = lit(domains).cast("array<string>")
    has_words = col("n_tokens") > 0
    top_domain_index = array_position("shares", array_max("shares")).cast("int") - 1
    rate = when(has_words, col("rate")).otherwise(0.0)
    uniform_draw = (
        hash_bucket(_SAMPLING_BUCKETS, "doc_id", lit(seed)) / _SAMPLING_BUCKETS
    )
    return rates.select(
        "doc_id",
        "n_tokens",
        when(has_words, get(domain_names, top_domain_index)).alias("domain"),
        map_from_arrays(domain_names, "shares").alias("posteriors"),
        rate.alias("rate"),
        floor(rate + uniform_draw).alias("copies"),
    )


def _to_double_array(values: Sequence[Column]) -> Column:
    return array(*values).cast("array<double>")
