"""SQL fragments shared by the query definitions."""

from __future__ import annotations

HAS_VALID_TIMESTAMP = "ts_ms BETWEEN 0 AND 4000000000000"
USABLE_READINGS = f"(SELECT * FROM readings WHERE station <> '' AND isfinite(co) AND {HAS_VALID_TIMESTAMP})"
IN_RANGE_READINGS = f"(SELECT * FROM {USABLE_READINGS} WHERE co BETWEEN 0 AND 1000)"
EVENT_DATE = "(DATE '1970-01-01' + (ts_ms // 86400000)::INT)"
RULE_MATCHES = """(NOT isnan(threshold) AND CASE comparison
    WHEN '<' THEN co < threshold WHEN '>' THEN co > threshold END)"""

IS_HIDDEN = "(file_name[1] IN ('.', '_'))"
READABLE_FILES = (
    f"(SELECT * FROM dropped_files WHERE NOT {IS_HIDDEN} AND file_text IS NOT NULL)"
)
LATEST_READABLE_FILES = f"""(SELECT * FROM {READABLE_FILES}
    QUALIFY drop_id = max(drop_id) OVER (PARTITION BY folder, file_name))"""
IS_SHORT = "(NOT regexp_matches(raw_line, ',[^,]'))"
FEED_LINES = """(SELECT * FROM feeds JOIN feed_lines USING (file_id)
    WHERE layout IN ('co_first', 'time_first'))"""


def extract_field(index: int | str, line: str = "raw_line") -> str:
    """Return SQL that extracts a comma-separated field by its zero-based index."""
    return f"string_split({line}, ',')[{index} + 1]"


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    """Return SQL that strictly parses an integer, yielding null for invalid input."""
    is_integer = f"regexp_full_match({text}, '[+-]?[0-9]+')"
    return f"(CASE WHEN {is_integer} THEN TRY_CAST({text} AS {data_type}) END)"


def parse_double(text: str) -> str:
    """Return SQL that strictly parses a double, yielding null for invalid input."""
    number_pattern = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?"
    pattern = rf"^[\x00-\x20]*(?:([+-]?(?:NaN|Infinity))|{number_pattern})[\x00-\x20]*$"
    value = rf"TRY_CAST(regexp_replace({text}, '{pattern}', '\1\2') AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({text}, '{pattern}') THEN {value} END)"


def format_double(value: str) -> str:
    """Return SQL that formats a double with the fewest digits needed.

    Nonzero magnitudes below 0.001 or at least 1e7 use scientific notation.
    """
    digits = f"trim(regexp_replace(abs({value})::VARCHAR, '[.]|e.*', '', 'g'), '0')"
    exponent = f"split_part(printf('%.15e', {value}), 'e', 2)::INT"
    return f"""(CASE
        WHEN isinf({value}) THEN replace({value}::VARCHAR, 'inf', 'Infinity')
        WHEN {value} = 0 OR abs({value}) >= 0.001 AND abs({value}) < 1e7 THEN {value}::VARCHAR
        ELSE if({value} < 0, '-', '') || {digits}[1] || '.'
            || coalesce(nullif({digits}[2:], ''), '0') || 'E' || {exponent} END)"""


def typed_lines(
    relation: str, co_field: int | str, co_type: str = "INT", line: str = "raw_line"
) -> str:
    """Return a subquery that adds the parsed ``co``, ``ts_ms`` and ``is_valid`` to each line.

    The timestamp is whichever of the first two fields is not ``co_field``.
    """
    co_text = extract_field(co_field, line)
    time_text = extract_field(f"1 - {co_field}", line)
    co = (
        parse_double(co_text)
        if co_type == "DOUBLE"
        else parse_integer(co_text, co_type)
    )
    return f"""(SELECT *, co IS NOT NULL AND ts_ms IS NOT NULL AS is_valid
        FROM (SELECT *, {co} AS co, {parse_integer(time_text)} AS ts_ms FROM {relation}))"""


def typed_feed_lines(co_type: str = "INT", line: str = "raw_line") -> str:
    """Return a subquery that parses feed lines by layout, skipping unknown layouts."""
    return typed_lines(FEED_LINES, "(layout = 'time_first')::INT", co_type, line)


def explode_file_lines(relation: str) -> str:
    """Return a subquery that explodes ``file_text`` into rows of ``line_no`` and ``raw_line``."""
    lines = r"regexp_extract_all(file_text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')"
    return f"""(SELECT * EXCLUDE (file_text, lines),
            generate_subscripts(lines, 1)::BIGINT AS line_no,
            rtrim(unnest(lines), chr(13) || chr(10)) AS raw_line
        FROM (SELECT *, {lines} AS lines FROM {relation}))"""
