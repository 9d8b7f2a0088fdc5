"""Test shared-equipment connected components and hop counts against a pure Python BFS."""

import random
from itertools import pairwise

import pytest

from sitemart.frames import create_literal_df
from sitemart.operators import graph
from sitemart.reports.queries import delay_exposure_hops, shared_equipment_groups
from tests.comparison import (
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    to_sorted_tuples,
)

MEMBERSHIP_SCHEMA = "node string, link string"


def search(memberships, origins):
    """Map each reachable node to (distance, nearest origin), breaking ties by smallest origin."""
    visited = {origin: (0, origin) for origin in origins}
    frontier = dict(visited)
    while frontier:
        candidates = [
            (neighbor, (frontier[node][0] + 1, frontier[node][1]))
            for node, link in memberships
            if node in frontier
            for neighbor, neighbor_link in memberships
            if neighbor_link == link and neighbor not in visited
        ]
        frontier = dict(sorted(candidates, reverse=True))
        visited |= frontier
    return visited


def make_chain_memberships(nodes):
    return [(node, f"{a}-{b}") for a, b in pairwise(nodes) for node in (a, b)]


def test_connected_components_handles_long_chain_hub_and_isolated_node(spark):
    nodes = [f"n{i}" for i in random.Random(5).sample(range(1000), 60)]
    hub = [(f"h{i}", "crane") for i in range(40)]
    memberships = [*make_chain_memberships(nodes), *hub, ("", "own machine")]
    expected = {node: min(search(memberships, [node])) for node, _ in memberships}
    actual_df = graph.connected_components(
        create_literal_df(spark, memberships, MEMBERSHIP_SCHEMA)
    )
    assert_rows_equal(actual_df.collect(), expected.items())


@pytest.mark.usefixtures("many_tasks")
def test_finds_nearest_origin_and_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LEVELS_PER_PLAN", 2)
    memberships = [
        *make_chain_memberships("zabcy"),
        *make_chain_memberships("bde"),
        *make_chain_memberships("ac"),
        *make_chain_memberships("pq"),
    ]
    origins = ["z", "y", "without machines"]
    actual_df = graph.find_nearest_origins(
        create_literal_df(spark, memberships, MEMBERSHIP_SCHEMA),
        create_literal_df(spark, zip(origins), "node string"),
    )
    expected = search(memberships, origins)
    assert expected["a"] == (1, "z") and expected["e"] == (4, "y")
    assert_rows_equal(
        actual_df.collect(), [(node, *nearest) for node, nearest in expected.items()]
    )


def test_shared_equipment_groups_match_reference_query(spark, small_dir):
    expected = run_reference_query(small_dir, "shared_equipment_groups")
    assert_tables_equal(shared_equipment_groups(spark, small_dir), expected)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_delay_exposure_counts_hops_to_nearest_high_risk_project(spark, request, data):
    data_dir = request.getfixturevalue(data)
    usage = (
        run_reference_query(data_dir, "loaded_usage")
        .select(["project_id", "equipment_id"])
        .drop_null()
    )
    memberships = set(to_sorted_tuples(usage))
    ratings = to_sorted_tuples(
        run_reference_query(data_dir, "vw_project_delay_risk").select(
            ["project_id", "delay_risk"]
        )
    )
    reachable = search(
        memberships, [p for p, risk in ratings if risk == "High" and p is not None]
    )
    expected = {node: (None, None) for node, _ in memberships} | reachable
    actual = delay_exposure_hops(spark, data_dir).collect()
    assert_rows_equal(actual, [(node, *nearest) for node, nearest in expected.items()])
