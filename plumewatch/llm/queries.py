"""Queries that run each corpus operator on a full stored table with production settings.

Results have one compact row per document, with counts, flags and digests of the full outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from plumewatch.llm import (
    byte_bpe,
    language,
    mixing,
    near_duplicates,
    pii,
    quality,
    repeats,
    token_files,
    toxicity,
    vector_search,
)
from plumewatch.llm.tables import (
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from plumewatch.storage.scratch import materialize, create_scratch_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 2

# Target share of tokens per domain: high-quality text in each language, excluding everything else.
DOMAIN_WEIGHTS = {"en": 0.4, "de": 0.225, "fr": 0.225, "es": 0.15, "junk": 0.0}


def load_domain_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ``domain`` of each document with a quality label: its language, or ``junk``."""
    languages = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "lang")
    quality_labels = read_corpus_table(spark, sf_dir, "labels").select(
        "doc_id", "quality"
    )
    domain = when(col("quality") == 1, col("lang")).when(col("quality") == 0, "junk")
    return quality_labels.join(languages, "doc_id").select(
        "doc_id", domain.alias("domain")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training.

    ``predicted`` uses the default threshold, and ``flagged`` uses the per-language threshold.
    """
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(1, folds=3)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    scored = materialize(
        toxicity.score_documents(docs, toxicity.train_classifier(docs, labels))
    )
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def domain_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count for a domain-weighted mixture.

    The target size of the mixture is the size of the input corpus.
    """
    docs = read_documents(spark, sf_dir)
    rates = mixing.fit_mixture(
        docs, load_domain_labels(spark, sf_dir), DOMAIN_WEIGHTS
    ).rates
    return rates.withColumn("posteriors", to_json("posteriors"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's counts and metrics, and whether it passes the default rules."""
    report = quality.assess(read_documents(spark, sf_dir))
    return report.withColumn("failed_rules", array_join("failed_rules", ","))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(2, folds=4)
    predictions = language.identify_language(
        docs, language.fit_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    index = vector_search.build_index(embeddings)
    return vector_search.search(index, embeddings.filter(col("vec_id") % 20 == 0))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    return repeats.remove_duplicate_substrings(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    token_files.write_token_files(
        docs, output_dir, tokenizer_path, EOD_TOKEN_ID, by_word=True
    )
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    checksum = crc32("packed_ids").alias("ids_crc32")
    return tokens_df.select("doc_id", "start", _token_count(), checksum)


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates.find_components(read_documents(spark, sf_dir))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the rule-based spans, plus all spans."""
    docs = read_documents(spark, sf_dir)

    def count_spans(kind: str) -> Column:
        spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii.find_personal_data(
        docs, pii.train_tagger(pii.label_by_rules(docs))
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute digests of each document's byte-level BPE token ids and of the decoded bytes."""
    return encode_and_digest(read_documents(spark, sf_dir)).drop("packed_ids")


def encode_and_digest(docs: DataFrame) -> DataFrame:
    """Return each document's ``packed_ids``, token count, and digests of ids and decoded bytes."""
    return byte_bpe.round_trip(docs, resolve_tokenizer_path(BYTE_RANKS_FILE)).select(
        "doc_id",
        _token_count(),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def _token_count() -> Column:
    return (length("packed_ids") / 4).cast("long").alias("n_tokens")


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
