"""Test the generic operators against brute-force reference implementations."""

import random
from functools import cache
from statistics import median

import pytest
from pyspark.sql.functions import array_repeat, collect_list, explode, sort_array, split

from plumewatch.audits.clocks import find_clock_faults
from plumewatch.audits.station_names import suggest_name_corrections
from plumewatch.operators.components import with_component
from plumewatch.operators.feeds import transform_and_union
from plumewatch.operators.medians import compute_median_and_mad
from plumewatch.operators.parsing import (
    Layout,
    replace_malformed_with_default,
    parse_lines,
)
from plumewatch.operators.patterns import low_co, flat_map_matches, stage_event
from plumewatch.operators.rules import RuleSet, matches_rule
from plumewatch.operators.similar_names import (
    generate_candidate_pairs,
    find_closest_within_two_edits,
)
from plumewatch.operators.watermarks import UNTIMED, report_untimed
from plumewatch.sizing import SLICE_ROWS_SETTING
from plumewatch.sources.tables import read_tables
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.inputs import make_reading

KNOWN_NAMES_SCHEMA = "known_name string, label string"


def edit_distance_up_to_3(left, right):
    @cache
    def is_within_distance(i, j, edits):
        while i < len(left) and j < len(right) and left[i] == right[j]:
            i, j = i + 1, j + 1
        if i == len(left) or j == len(right):
            return len(left) - i + len(right) - j <= edits
        next_positions = ((i + 1, j), (i, j + 1), (i + 1, j + 1))
        return edits > 0 and any(
            is_within_distance(*position, edits - 1) for position in next_positions
        )

    return next((edits for edits in range(3) if is_within_distance(0, 0, edits)), 3)


def assert_closest_names_are_found(frame, names, known_names):
    closest = [
        (name, *min((edit_distance_up_to_3(name, k), k) for k in known_names))
        for name in names
    ]
    inputs = frame("name string", zip(names)), frame(
        KNOWN_NAMES_SCHEMA, zip(known_names, known_names)
    )
    assert collect_sorted_rows(find_closest_within_two_edits(*inputs)) == sorted(
        c for c in closest if c[1] <= 2
    )


def test_fuzzy_name_matching_agrees_with_brute_force(frame):
    rng = random.Random(0)
    alphabet = "abø🌫"

    def misspell(name):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randrange(2) :]
            )
        return name

    lengths = [*range(30), *range(30), 200, 3000]
    known_names = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    names = {misspell(name) for name in sorted(known_names) for _ in range(12)}
    assert_closest_names_are_found(frame, names, known_names)


@pytest.mark.parametrize("shape", ["Harbour Road {}{}", "Unit {} of Road {}"])
def test_candidate_pairs_are_bounded_for_numbered_names(frame, shape):
    def make_numbered_names(count, step=1):
        return [
            shape.format(f"{n // 100:02}", f"{n % 100:02}")
            for n in range(0, count, step)
        ]

    def count_candidate_pairs(known_names):
        inputs = frame("name string", zip(names)), frame(
            KNOWN_NAMES_SCHEMA, zip(known_names, known_names)
        )
        return generate_candidate_pairs(*inputs).distinct().count()

    rng = random.Random(0)
    names = set()
    for name in make_numbered_names(10_000, 97):
        for index in rng.sample(range(len(name)), 2):
            name = (
                name[:index]
                + rng.choice(["", "7", "x"])
                + name[index + rng.randrange(2) :]
            )
        names.add(name)
    assert_closest_names_are_found(frame, names, make_numbered_names(10_000, 11))
    assert count_candidate_pairs(make_numbered_names(10_000)) < 300 * len(names)


def test_name_corrections_rank_by_edit_distance_then_name(frame):
    stations = [
        (name, None, None, None) for name in ("Park-1", "park-1", "Park-2", "Ærø")
    ]
    raw_names = [
        "Park-2",
        " PARK-2 ",
        " PARK-2 ",
        "Park-3",
        "ærø",
        "Park-1234",
        "",
        None,
    ]
    readings = [
        make_reading(i, None, None, station=name) for i, name in enumerate(raw_names)
    ]
    assert collect_sorted_rows(
        suggest_name_corrections(
            frame("readings", readings), frame("stations", stations)
        )
    ) == [
        (" PARK-2 ", 2, "Park-2", 0),
        ("Park-1234", 1, None, None),
        ("Park-3", 1, "Park-1", 1),
        ("ærø", 1, "Ærø", 1),
    ]


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_of_chain_star_and_isolated_nodes(
    frame, configure, links_per_task
):
    configure(SLICE_ROWS_SETTING, links_per_task)
    chain = list(range(-300, 300))
    star = list(range(1000, 1300))
    pairs = [[node, node + 1] for node in range(2000, 2040, 2)]
    components = [[-(2**63), 2**63 - 1], chain, star, *pairs, [5000], [5001]]
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], node) for node in star),
        *pairs * 2,
        components[0],
    ]
    nodes = frame(
        "node bigint", [(node,) for component in components for node in component]
    )
    labelled = with_component(nodes, frame("a bigint, b bigint", edges))
    actual = labelled.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_values(actual, "nodes") == components


@pytest.mark.parametrize("slice_rows", [40, 10_000])
def test_median_and_mad_are_exact(frame, configure, slice_rows):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(0)
    groups = {
        size: [float(rng.randrange(300)) for _ in range(size)]
        for size in (1, 2, 3, 8, 1200)
    }
    df = frame(
        "key int, value double", [(key, v) for key in groups for v in groups[key]]
    )
    expected = [
        (
            key,
            median(group),
            median(abs(value - median(group)) for value in group),
            len(group),
        )
        for key, group in groups.items()
    ]
    assert collect_sorted_rows(compute_median_and_mad(df, ["key"], "value")) == expected


def test_inlined_and_joined_rule_sets_return_same_matches(spark, awkward_tables):
    readings, rules = read_tables(spark, awkward_tables, "readings", "alert_rules")
    inlined_matches, joined_matches = (
        collect_sorted_rows(
            rule_set.beside(readings).filter(matches_rule()), "reading_id", "rule_id"
        )
        for rule_set in (RuleSet(rules), RuleSet(rules, max_inline=2))
    )
    assert inlined_matches and inlined_matches == joined_matches


def test_parse_lines_supports_custom_layout_and_delimiter(frame):
    raw_lines = ["x;7;5", "x;7;n/a", "x;later;5", "x;7;"]
    lines = frame(
        "station string, raw_line string", [("Quay", line) for line in raw_lines]
    )
    parsed = parse_lines(lines, Layout(co_field=2, time_field=1), delimiter=";")
    assert replace_malformed_with_default(parsed).drop("raw_line").collect() == [
        ("Quay", 5, 7, None),
        ("", 0, 0, "bad_co"),
        ("", 0, 0, "bad_time"),
        ("", 0, 0, "too_few_fields"),
    ]


def test_transform_and_union_supports_filter_and_explode(frame):
    exploded_values = explode(split("text", ",").cast("array<int>"))
    merged = transform_and_union(
        (frame("co int", [(1,), (2,)]), lambda df: df.filter("co > 1")),
        (
            frame("text string", [("2,3",)]),
            lambda df: df.select(exploded_values.alias("co")),
        ),
    )
    assert collect_sorted_values(merged, "co") == [2, 2, 3]


def test_flat_map_matches_emits_zero_or_more_rows_per_match(frame):
    matches = low_co(3).match(frame("co int", [(0,), (2,), (3,)]))
    copies = array_repeat(stage_event()["co"], stage_event()["co"])
    assert collect_sorted_values(flat_map_matches(matches, copies, "copy"), "copy") == [
        2,
        2,
    ]
    assert matches.select(stage_event(1)).collect() == [(None,), (None,)]


def test_null_and_out_of_range_timestamps_are_reported(frame, tmp_path, caplog):
    timestamps = [None, -1, 0, 4 * 10**12, 4 * 10**12 + 1]
    readings = frame(
        "readings", [make_reading(i, 1.0, ts_ms) for i, ts_ms in enumerate(timestamps)]
    )
    report = report_untimed(readings, str(tmp_path)).read(UNTIMED)
    expected = [(0, "no_time"), (1, "time_out_of_range"), (4, "time_out_of_range")]
    assert collect_sorted_rows(report, "reading_id", "reason") == expected
    assert "3 readings" in caplog.text


def test_clock_audit_counts_readings_made_late_by_future_timestamp(frame):
    now_ms = 1_710_000_000_000
    timestamps = [
        now_ms,
        now_ms - 5,
        now_ms * 2,
        now_ms + 1,
        now_ms + 2,
        now_ms // 1000,
        now_ms * 1000,
        None,
        -1,
    ]
    rows = [
        make_reading(i, 1.0, ts_ms, received_ms=now_ms)
        for i, ts_ms in enumerate(timestamps)
    ]
    assert find_clock_faults(frame("readings", rows)).first().asDict() == {
        "sensor_id": 1,
        "reading_count": 9,
        "no_time_count": 2,
        "wrong_unit_count": 2,
        "ahead_count": 1,
        "late_count": 4,
        "overtaken_count": 2,
    }
