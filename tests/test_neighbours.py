"""Test that grid bucketing and spatial pruning miss no neighbours in dense station clusters."""

import random

import pytest

from plumewatch.analytics import neighbours
from plumewatch.functions.times import HOUR_MS
from plumewatch.operators.components import with_component
from plumewatch.plans.catalog import get_sql_definition
from plumewatch.plans.reports import neighbour_confirmed_alerts, pollution_incidents
from tests.awkward_tables import write_tables
from tests.compare import assert_matches_sql
from tests.inputs import make_reading


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write pairs of dense station clusters whose gap is within metres of the neighbour radius."""
    rng = random.Random(0)
    directions = [(1, 0), (0, -1), (0.6, 0.8), (-0.8, 0.6)]
    stations = []
    for pair_index in range(24):
        x = pair_index * 10_000 - 100_000
        y = rng.randrange(-3000, 3000)
        (dx, dy), gap = directions[pair_index % 4], 1500 + pair_index // 4
        for left, bottom in ((x, y), (x + int(dx * gap), y + int(dy * gap))):
            for _ in range(12):
                coordinates = (left + rng.randrange(4), bottom + rng.randrange(4))
                stations.append((f"Site {len(stations)}", None, *coordinates))
    readings = [
        make_reading(
            2 * i + hour, rng.choice([10.0, 200.0]), hour * HOUR_MS, station=name
        )
        for i, (name, *_) in enumerate(stations)
        for hour in range(2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), stations=stations, readings=readings
    )


@pytest.mark.parametrize("query", [neighbour_confirmed_alerts, pollution_incidents])
def test_matches_sql_for_dense_clusters_at_radius_boundary(
    spark, crowded_tables, query
):
    assert_matches_sql(
        query(spark, crowded_tables), get_sql_definition(query), crowded_tables
    )


def test_incidents_do_not_broadcast_grid_cells_or_component_labels(
    spark, crowded_tables, monkeypatch, capsys
):
    def explain_and_label_components(nodes, edges):
        edges.explain()
        return with_component(nodes, edges)

    monkeypatch.setattr(neighbours, "with_component", explain_and_label_components)
    pollution_incidents(spark, crowded_tables).explain()
    plans = capsys.readouterr().out
    assert "Generate explode" in plans and "Broadcast" not in plans
