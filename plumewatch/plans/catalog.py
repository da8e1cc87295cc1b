"""Discover the named queries, for the CLI and for tests that cover every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumewatch.plans import (
    audits,
    event_time,
    ingestion,
    jobs,
    loads,
    matching,
    models,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    jobs,
    ingestion,
    matching,
    event_time,
    streams,
    loads,
    audits,
    reports,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
