from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CLASHING_COLUMNS


@pytest.fixture
def random():
    return Random(0)


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for document DataFrames with ``CLASHING_COLUMNS``. Default ids start at 0."""

    def build_documents(texts, ids=None, langs=None):
        ids = range(len(texts)) if ids is None else ids
        rows = zip(ids, texts, langs or [None] * len(texts), strict=True)
        clashing_columns = (lit("clash").alias(name) for name in CLASHING_COLUMNS)
        df = frame("doc_id bigint, text string, lang string", rows)
        return df.coalesce(2).select("*", *clashing_columns)

    return build_documents


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain
