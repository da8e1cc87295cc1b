"""Parse raw lines into typed readings and handle malformed records."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from plumewatch.functions.fields import (
    has_too_few_fields,
    parse_decimal,
    parse_integer,
    remove_pattern,
    split_fields,
)


class Layout(NamedTuple):
    """The 0-based field positions in a line. The timestamp field is optional."""

    co_field: int
    time_field: int | None

    @property
    def field_count(self) -> int:
        """The minimum number of fields a line must have."""
        return max(self.co_field, self.time_field or 0) + 1


CO_FIRST = Layout(co_field=0, time_field=1)
TIME_FIRST = Layout(co_field=1, time_field=0)
LAYOUTS = {"co_first": CO_FIRST, "time_first": TIME_FIRST}

# Placeholder record for lines that fail to parse.
DEFAULT_RECORD = {"station": "", "co": 0, "ts_ms": 0}


def parse_lines(
    lines: DataFrame,
    layout: Layout | None = None,
    *,
    co_type: Literal["int", "bigint", "double"] = "int",
    delimiter: str = ",",
    line: Column | None = None,
) -> DataFrame:
    """Parse delimited text, adding ``co``, ``ts_ms`` and ``error_kind``.

    The text comes from ``line``, by default the column ``raw_line``. Without a ``layout``, each
    row's ``layout`` column selects one of ``LAYOUTS``. A malformed line gets null values and the
    error kind 'too_few_fields', 'bad_co' or 'bad_time', whichever applies first.
    """
    line = col("raw_line") if line is None else line
    field_count = max(
        spec.field_count for spec in ([layout] if layout else LAYOUTS.values())
    )
    co_text, time_text = (_get_field(layout, name) for name in Layout._fields)
    co = (
        parse_decimal(co_text)
        if co_type == "double"
        else parse_integer(co_text, co_type)
    )
    parsed_values = struct(co.alias("co"), parse_integer(time_text).alias("ts_ms"))

    is_valid = isnotnull("co")
    if layout is None or layout.time_field is not None:
        is_valid &= isnotnull("ts_ms")
    error_kind = (
        when(has_too_few_fields(line, delimiter, field_count), "too_few_fields")
        .when(isnull("co"), "bad_co")
        .otherwise("bad_time")
    )
    return (
        lines.withColumn(
            "_fields", split_fields(line, delimiter, limit=field_count + 1)
        )
        # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
        .select(*lines.columns, inline(array(parsed_values))).withColumns(
            {
                "co": when(is_valid, col("co")),
                "ts_ms": when(is_valid, col("ts_ms")),
                "error_kind": when(~is_valid, error_kind),
            }
        )
    )


def _get_field(layout: Layout | None, name: str) -> Column:
    if layout is not None:
        index = lit(getattr(layout, name)).cast("int")
    else:
        layouts = LAYOUTS.items()
        index = coalesce(
            *(when(col("layout") == k, getattr(v, name)) for k, v in layouts)
        )
    return get("_fields", index)


def is_malformed() -> Column:
    """Return whether a line failed to parse."""
    return isnull("co")


def drop_malformed(parsed_df: DataFrame) -> DataFrame:
    """Drop the lines that failed to parse."""
    return parsed_df.filter(~is_malformed()).drop("error_kind")


def replace_malformed_with_default(
    df: DataFrame, is_invalid: Column | None = None
) -> DataFrame:
    """Replace malformed records with ``DEFAULT_RECORD``, including the station.

    ``is_invalid`` selects the rows to replace, by default those that failed to parse.
    """
    is_invalid = is_malformed() if is_invalid is None else is_invalid
    return df.withColumns(
        {
            name: when(is_invalid, default).otherwise(col(name))
            for name, default in DEFAULT_RECORD.items()
            if name in df.columns
        }
    )


def recover_by_scrubbing(
    lines: DataFrame, pattern: str, layout: Layout | None = None
) -> DataFrame:
    """Remove ``pattern`` and return only the changed lines, parsed from their ``clean_line``."""
    changed_df = lines.withColumn(
        "clean_line", remove_pattern(col("raw_line"), pattern)
    ).filter(col("clean_line") != col("raw_line"))
    return parse_lines(changed_df, layout, line=col("clean_line"))
