"""From raw documents to training tokens: filter, deduplicate, mask, mix and encode.

Each stage takes a Spark session, the output of the previous stage, and the source table directory.
It reads ``doc_id`` and the full ``text`` without truncation. All stages except the last preserve
their input columns, regardless of names and values. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from plumewatch.llm import mixing, near_duplicates, pii, quality
from plumewatch.llm.queries import DOMAIN_WEIGHTS, encode_and_digest, load_domain_labels
from plumewatch.llm.tables import read_corpus_table
from plumewatch.session import build_session
from plumewatch.storage.scratch import materialize_step

# Fraction of all tokens to sample. A much higher budget would require repeating documents.
MIX_BUDGET = 0.6


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Rows are evaluated independently, so passing rows are kept even if duplicated or missing an id.
    """
    return quality.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Rows that share an id are reduced to one, and rows with a null id are dropped. Null and empty
    texts are not treated as duplicates and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars``.

    All rows are kept, including duplicates and null ids. Null and empty texts are unchanged.
    """
    masked = pii.redact(docs, pii.train_tagger(pii.label_by_rules(docs)))
    return masked.withColumn("n_chars", length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus without replacement to match the domain weights.

    Rows that share an id, including null, are kept or dropped together. Documents with no words
    are dropped. If no document is labelled, sampling is uniform.
    """
    domain_labels = load_domain_labels(spark, sf_dir)
    mixture = mixing.fit_mixture(
        docs, domain_labels, DOMAIN_WEIGHTS, budget=MIX_BUDGET, max_rate=1.0
    )
    return mixing.sample_mixture(docs, mixture)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token ids, with digests of the ids and the decoded text.

    All rows are encoded, including duplicates and null ids. Null and empty texts have no tokens.
    """
    return encode_and_digest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("personal_data", mask_personal_data),
    ("domain_mixing", mix_domains),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
