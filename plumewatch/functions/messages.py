"""Message templates and formatting for readings, alerts and reports."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    rpad,
    substring,
    substring_index,
    transform,
    when,
)

# Downstream consumers of the text outputs depend on these exact formats.
READING_TEMPLATE = "station name: {station}, carbon monoxide: {co}"
OBSERVATION_TEMPLATE = (
    "Observation{{id ={station}, carbonmonoxide='{co}', time interval={ts_ms}}}"
)
LOW_CO_ALERT_TEMPLATE = "Low CO Alert: {co:f}, Station Name: {station}"
HIGH_CO_ALERT_TEMPLATE = "Station alert - CO: {co}, Name: {station}"
POLLUTION_ALERT_TEMPLATE = "Pollution Alert: {station}, carbon: {co}"
LOW_POLLUTION_ALERT_TEMPLATE = "Low pollution alert: {co}"
TYPED_ALERT_TEMPLATE = "Alert{{id={alert_id}}}"
REJECTED_LINE_TEMPLATE = "{station} - Error with line number: {line_no}"
LINES_PROCESSED_TEMPLATE = "{station} - Number of lines processed: {line_count}"
FILE_NOT_FOUND_TEMPLATE = "{station} - File not found: {file_path}"
RULE_ALERT_TEMPLATE = "Rule {rule_id} ({stage_name}) - CO: {co}, Name: {station}"

# Bounds on the number of significant digits of a double in scientific notation.
MIN_DIGITS, MAX_DIGITS = 2, 17


def render(template: str, **values: Column) -> Column:
    """Fill a template's ``{name}`` placeholders from ``values`` or from columns of the same name.

    A placeholder may include a printf format specifier, as in ``{co:f}`` or ``{co:.1f}``. The
    result is null if any value is null.
    """
    parts = []
    for literal_text, field_name, format_spec, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name is None:
            continue
        value = values.get(field_name, col(field_name))
        if format_spec:
            value = when(value.isNotNull(), format_string(f"%{format_spec}", value))
        parts.append(value.cast("string"))
    return concat(*parts)


def shortest_digits(value: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. 54.0, 3.0E9 or 1.0E-4.

    Before Java 19, a cast adds unnecessary digits to some very large and very small numbers, e.g.
    2e23 becomes 1.9999999999999998E23. For scientific notation, try each precision in turn,
    rounding in both directions (nearest first), and use the first candidate that round-trips.
    """
    text = value.cast("string")
    # Casting to bigint gives the exact digits, which casting directly to string does not.
    exact_integer = when(
        F.abs(value).between(2**53, 2**63 - 1024), F.abs(value).cast("bigint")
    )
    digits = coalesce(
        exact_integer.cast("string"), regexp_replace(text, "[-.]|E.*", "")
    )
    exponent = coalesce(
        length(exact_integer) - 1, substring_index(text, "E", -1).try_cast("int")
    )

    def build_candidate(attempt: Column) -> Column:
        precision = (attempt / 2).cast("int")
        round_up = (substring(digits, precision + 1, 1) >= "5") == (attempt % 2 == 0)
        rounded_digits = rpad(digits, precision, "0").cast("bigint") + round_up.cast(
            "int"
        )
        mantissa = regexp_replace(
            rounded_digits.cast("string"), "^(.)(.+?)0*$", "$1.$2"
        )
        sign = when(value < 0, "-").otherwise("")
        return concat(
            sign, mantissa, lit("E"), exponent + length(rounded_digits) - precision
        )

    candidates = transform(
        lit(list(range(2 * MIN_DIGITS, 2 * MAX_DIGITS + 2))), build_candidate
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.try_cast("double") == value), 0
    )
    return coalesce(when(text.contains("E"), shortest), text)


def to_single_line(text: Column) -> Column:
    """Replace each CR or LF with a space so the text is written as a single line."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))
