"""Test connected components, running totals and peer ranks against plain Python results."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from slopewise import TrendSpec
from slopewise.analytics.segments import rank_among_peers
from slopewise.operators.chains import label_connected_components
from slopewise.operators.ranking import with_weight_below

LINK_CASES = {
    "long path": {node: node - 1 for node in range(70)},
    "long circle with a tail": {node: node % 37 + 1 for node in range(50)},
    "star": {0: None} | dict.fromkeys(range(1, 60), 0),
    "no real links": {1: None, 2: 2, 3: 99},
    "tangle": {node: Random(node).randrange(330) for node in range(300)},
}


def find_connected_components(edges: dict) -> set[frozenset]:
    components = {node: frozenset([node]) for node in edges}
    for node, predecessor in edges.items():
        merged = components[node] | components.get(predecessor, frozenset())
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize("shape", LINK_CASES)
def test_connected_components_match_reference(frame, shape):
    edges_df = frame("line long, previous long", LINK_CASES[shape].items())
    actual = defaultdict(set)
    for node, component_id in label_connected_components(
        edges_df, "line", "previous"
    ).collect():
        actual[component_id].add(node)
    assert set(map(frozenset, actual.values())) == find_connected_components(
        LINK_CASES[shape]
    )


def test_running_totals_accumulate_across_partitions(frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(0)
    sizes = {"large": 400, None: 60, "lone": 1}
    rows = [(g, 1 + i * 1e-9, rng.randrange(5)) for g in sizes for i in range(sizes[g])]
    distribution_df = frame("name string, value double, weight long", rows)
    ranked = with_weight_below(distribution_df, ["name"], "value", "weight").collect()

    assert len(ranked) == len(rows)
    for row in ranked:
        group = [(value, weight) for name, value, weight in rows if name == row.name]
        assert row.group_weight == sum(weight for _, weight in group)
        assert row.weight_below == sum(
            weight for value, weight in group if value < row.value
        )


def test_z_score_is_null_for_zero_variance_peers_regardless_of_partitioning(
    frame, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    plans = [(line, line % 100) for line in range(20_000)]
    fees = [
        (line, date(2019, 5, 1), Decimal(1999 + 37 * plan) / 100)
        for line, plan in plans
    ]
    ranked_df = rank_among_peers(
        frame("line int, day date, fee decimal(12,2)", fees),
        TrendSpec(keys=["line"], date_column="day", measures=["fee"]),
        frame("line int, plan int", plans),
        "plan",
    )
    assert ranked_df.select(
        "peer_count", "z_score", "rank_share"
    ).distinct().collect() == [(200, None, 0)]
