"""Test column expressions. All malformed input text is synthetic."""

import math
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from plumewatch.functions import conditions, fields, messages, times


@pytest.fixture(scope="module")
def evaluate(frame):
    def evaluate_expression(column_fn, data_type, values):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return evaluate_expression


def text_lists(alphabet):
    return st.lists(st.text(alphabet, max_size=8), min_size=50, max_size=100)


@given(text_lists("a,é\r\n\x0b\u2028"))
def test_splits_lines_only_on_lf_crlf_or_cr(evaluate, file_contents):
    expected = [
        [line.decode() for line in text.encode().splitlines()] or None
        for text in file_contents
    ]
    assert evaluate(fields.split_lines, "string", file_contents) == expected


@pytest.mark.parametrize(("delimiter", "count"), [(",", 2), ("|", 3), ("|;", 2)])
@given(lines=text_lists("1 ,|;"))
def test_field_count_check_ignores_trailing_empty_fields(
    evaluate, delimiter, count, lines
):
    expected = [not any(line.split(delimiter)[count - 1 :]) for line in lines]
    assert (
        evaluate(
            lambda x: fields.has_too_few_fields(x, delimiter, count), "string", lines
        )
        == expected
    )


@pytest.mark.parametrize("delimiter", [";", "|", ".", "\t", " ", "\\", "||"])
def test_delimiter_is_matched_literally(evaluate, delimiter):
    line = delimiter.join(["a", "", "b"])
    actual = evaluate(lambda x: fields.split_fields(x, delimiter), "string", [line])
    assert actual == [["a", "", "b"]]


@pytest.mark.parametrize(("data_type", "bits"), [("int", 32), ("bigint", 64)])
@given(garbled=text_lists("0019+-. e\n４"))
def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(
    evaluate, data_type, bits, garbled
):
    limit = 2 ** (bits - 1)
    inputs = [
        *garbled,
        *map(str, (limit - 1, limit, -limit, -limit - 1)),
        "-" + "0" * 40 + "7",
    ]
    expected = [
        (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
        for text in inputs
    ]
    assert (
        evaluate(lambda x: fields.parse_integer(x, data_type), "string", inputs)
        == expected
    )


def test_parse_decimal_accepts_only_valid_formats(evaluate):
    valid_cases = {
        "5": 5,
        " 5.\t": 5,
        ".5": 0.5,
        "-1E2f": -100,
        "1e999": math.inf,
        "-Infinity": -math.inf,
    }
    invalid_inputs = [
        "",
        ".",
        "e5",
        "1e",
        "nan",
        "inf",
        "infinity",
        "0x10",
        "1_0",
        "\u00a05",
        "NaNd",
        "5ff",
    ]
    assert evaluate(fields.parse_decimal, "string", valid_cases) == list(
        valid_cases.values()
    )
    assert evaluate(fields.parse_decimal, "string", invalid_inputs) == [None] * len(
        invalid_inputs
    )
    assert all(
        map(math.isnan, evaluate(fields.parse_decimal, "string", ["NaN", " -NaN"]))
    )


def test_pattern_removal_is_single_pass(evaluate):
    def clean(line):
        return fields.remove_pattern(line, fields.STRAY_MARKER_OR_SPACE_PATTERN)

    assert evaluate(clean, "string", ["4//s2, 1\t", "////ss", "/ /s"]) == [
        "42,1",
        "//s",
        "//s",
    ]


def test_formats_doubles_with_shortest_representation(evaluate):
    expected = [
        "54.0",
        "-0.0",
        "0.001",
        "1.0E-4",
        "9999999.0",
        "1.0E7",
        "3.0E9",
        "-Infinity",
    ]
    expected += [
        "2.0E23",
        "2.82879384806159E17",
        "9.223372036854776E18",
        "0.30000000000000004",
    ]
    assert (
        evaluate(messages.shortest_digits, "double", map(float, expected)) == expected
    )


def test_formatted_doubles_round_trip_with_minimal_digits(evaluate):
    def count_digits(text):
        return max(2, len(Decimal(text).normalize().as_tuple().digits))

    rng = random.Random(0)
    integral_values = [
        7247476506700563000.0,
        *(float(rng.randrange(-(2**63), 2**63)) for _ in range(20_000)),
    ]
    values = [
        *integral_values,
        *(2.0**power for power in range(-1074, 1024)),
        1e23,
        9.999999999999999e22,
    ]
    formatted = evaluate(messages.shortest_digits, "double", values)
    assert list(map(float, formatted)) == values
    assert [
        text
        for text in formatted
        if count_digits(text) > count_digits(repr(float(text)))
    ] == []
    assert list(map(Decimal, formatted[: len(integral_values)])) == [
        Decimal(repr(value)) for value in integral_values
    ]


@pytest.mark.parametrize(
    ("template", "text"),
    [
        (
            messages.READING_TEMPLATE,
            "station name: 100% {Quay}, carbon monoxide: 0.0078125",
        ),
        (
            messages.LOW_CO_ALERT_TEMPLATE,
            "Low CO Alert: 0.007813, Station Name: 100% {Quay}",
        ),
        (
            messages.OBSERVATION_TEMPLATE,
            "Observation{id =100% {Quay}, carbonmonoxide='0.0078125', time interval=7}",
        ),
    ],
)
def test_templates_insert_values_unchanged(frame, template, text):
    rows = [("100% {Quay}", 0.0078125, 7), ("Quay", None, 7)]
    events_df = frame("station string, co double, ts_ms bigint", rows)
    assert events_df.select(messages.render(template)).collect() == [(text,), (None,)]


def test_threshold_filters_exclude_nan_and_null(frame):
    values = [None, math.nan, -math.inf, 49.0, 50.0, 51.0, math.inf]
    events_df = frame("co double", [(value,) for value in values])
    assert events_df.filter(conditions.co_below(50)).collect() == [(-math.inf,), (49,)]
    assert events_df.filter(conditions.co_above(50)).collect() == [(51,), (math.inf,)]


def test_dates_and_hours_are_utc(evaluate):
    millis = [-1, 0, times.DAY_MS - 1, times.midnight_ms(date(2024, 3, 11))]
    expected_dates = [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(2024, 3, 11),
    ]
    assert evaluate(times.utc_date, "bigint", millis) == expected_dates
    assert evaluate(times.utc_hour_of_day, "bigint", millis) == [23, 0, 23, 0]
