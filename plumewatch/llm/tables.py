"""Read corpus tables, stored as ``<folder>/<name>.parquet``, and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plumewatch.sizing import estimated_bytes
from plumewatch.storage.files import escape_glob

_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{escape_glob(str(folder))}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table for compute-heavy processing.

    A single small file is likely one row group, which only one task reads, so it is repartitioned.
    """
    docs = read_corpus_table(spark, folder, "documents")
    is_single_small_file = (
        estimated_bytes(docs) < _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_single_small_file
        else docs
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
