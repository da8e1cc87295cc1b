"""Test that every query with a SQL definition returns the same results as that SQL."""

import pytest

from plumewatch.plans.catalog import get_all_queries, get_sql_definition
from tests.compare import assert_matches_sql

parametrize_sql_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(q, id=name)
        for name, q in get_all_queries().items()
        if get_sql_definition(q)
    ],
)


@parametrize_sql_queries
def test_matches_sql_on_sample_tables(spark, sample_tables, query):
    assert_matches_sql(
        query(spark, sample_tables), get_sql_definition(query), sample_tables
    )


@parametrize_sql_queries
def test_matches_sql_on_edge_case_tables_with_hot_keys_split(
    spark, awkward_tables, small_slices, query
):
    assert_matches_sql(
        query(spark, awkward_tables), get_sql_definition(query), awkward_tables
    )
