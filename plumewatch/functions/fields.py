"""Line splitting, field splitting and strict numeric parsing for unquoted logger text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    when,
)

# Accepted numeric formats. Spark's casts alone would also accept ' 7', 'nan' and 'inf'.
# The digit limit rejects most overflows before casting, because a failed cast is very slow.
INTEGER_PATTERNS = {
    "int": r"\A[+-]?0*[0-9]{1,10}+\z",
    "bigint": r"\A[+-]?0*[0-9]{1,19}+\z",
}
DECIMAL_PATTERN = (
    r"\A[\x00-\x20]*+[+-]?"
    r"(?:NaN|Infinity|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[fFdD]?)"
    r"[\x00-\x20]*+\z"
)

# Text to strip before parsing a line: a marker emitted by some loggers, and ASCII whitespace.
STRAY_MARKER_PATTERN = "//s"
STRAY_MARKER_OR_SPACE_PATTERN = r"//s|[ \x09-\x0D]"


def normalize_line_endings(text: Column) -> Column:
    """Convert line endings to LF and drop the trailing one. Return null for empty text."""
    terminator_length = (
        when(text.endswith("\r\n"), 2)
        .when(text.endswith("\n") | text.endswith("\r"), 1)
        .when(text != "", 0)
    )
    body = substring(
        text.cast("binary"), 1, octet_length(text) - terminator_length
    ).cast("string")
    return replace(replace(body, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CRLF or CR. Return null for empty text."""
    return split(normalize_line_endings(text), "\n")


def split_fields(line: Column, delimiter: str = ",", limit: int = -1) -> Column:
    """Split a line into fields. With a limit, the last field holds the rest of the line."""
    return split(line, re.escape(delimiter), limit)


def strip_trailing_delimiters(line: Column, delimiter: str = ",") -> Column:
    """Remove trailing empty fields from a line."""
    escaped_delimiter = re.escape(delimiter)
    stripped = regexp_replace(
        line, rf"(?<!{escaped_delimiter})(?:{escaped_delimiter})++\z", ""
    )
    return when(line.endswith(delimiter), stripped).otherwise(line)


def has_too_few_fields(
    line: Column, delimiter: str = ",", min_fields: int = 2
) -> Column:
    """Check whether a line has fewer than ``min_fields`` fields, ignoring trailing empty ones."""
    content = strip_trailing_delimiters(line, delimiter)
    return substring_index(content, delimiter, min_fields - 1) == content


def remove_pattern(line: Column, pattern: str) -> Column:
    """Remove all regex matches in a single left-to-right pass."""
    return regexp_replace(line, pattern, "")


def parse_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer. Return null on invalid input or overflow."""
    return when(field.rlike(INTEGER_PATTERNS[data_type]), field.try_cast(data_type))


def parse_decimal(field: Column) -> Column:
    """Parse an optionally padded decimal, NaN or Infinity as a double. Return null if invalid."""
    return when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def is_hidden(file_name: Column) -> Column:
    """Check whether a file name starts with '.' or '_', which marks an incomplete upload."""
    return file_name.startswith(".") | file_name.startswith("_")
