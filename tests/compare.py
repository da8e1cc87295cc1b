"""Compare a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from plumewatch.sources.tables import SCHEMAS


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with each source table registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual = _normalize_schema(df.toArrow())
    expected = _normalize_schema(run_sql(query, tables_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Strip engine-specific schema details: time zones, nullability and list element names."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        if pa.types.is_list(data_type):
            return pa.list_(normalize_type(data_type.value_type))
        if pa.types.is_struct(data_type):
            return pa.struct(
                [(field.name, normalize_type(field.type)) for field in data_type]
            )
        return data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple[Any, ...]]:
    """Return rows sorted by non-float columns first, so that rounding error cannot reorder them."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    rows = zip(*(table[field.name].to_pylist() for field in fields))
    return sorted(rows, key=repr)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list[Any]:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def max_partition_size(df: DataFrame) -> int:
    """Return the largest partition's row count. Collects all columns so that no step is pruned."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())
