"""Graph connectivity between nodes that share links, such as projects that share equipment.

The input is a bipartite graph of distinct, non-null ``(node, link)`` memberships. Node pairs are
never generated, so a link with a million nodes takes only a million rows. Connected components and
breadth-first search both read their input repeatedly, so it should be materialized. Each iteration
is also materialized to keep query plans short.
"""

from itertools import count

from pyspark.sql import DataFrame

from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import null_safe_join, left_join_lookup, union_all
from sitemart.storage.scratch import materialize

_LEVELS_PER_PLAN = 32


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Return one row per ``node``, with the minimum node in its component as ``component``."""
    min_nodes_df = summarize(memberships_df, ["link"], parent="min(node)")
    edges_df = left_join_lookup(memberships_df, min_nodes_df, "link", "parent").filter(
        "node <> parent"
    )
    roots_df = find_component_roots(
        materialize(edges_df.select("node", "parent").distinct())
    )
    nodes_df = left_join_lookup(
        memberships_df.select("node").distinct(), roots_df, "node", "parent"
    )
    return materialize(
        nodes_df.selectExpr("node", "coalesce(parent, node) AS component")
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's root, given distinct edges to a smaller ``parent``.

    The root is the minimum node of a component and has no row; every other node has exactly one.
    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They shorten every path by a constant factor, so the number of
    iterations is logarithmic in the path length.
    """
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def find_nearest_origins(memberships_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from each ``node`` in ``origins_df``, to any depth.

    Return one row per reachable node, with its distance in ``hops`` and its nearest ``origin``,
    breaking ties by the smallest origin. Single-node links connect nothing and are dropped up
    front. Each hop then materializes one progressively smaller table: the memberships of the
    frontier and of the unvisited nodes.
    """
    shared_links_df = summarize(memberships_df, ["link"], nodes="count(*)").filter(
        "nodes > 1"
    )
    shared_memberships_df = null_safe_join(
        memberships_df, materialize(shared_links_df), ["link"], "left_semi"
    )
    levels = [materialize(origins_df.selectExpr("node", "0 AS hops", "node AS origin"))]
    remaining_df = materialize(
        left_join_lookup(shared_memberships_df, levels[0], "node", "origin")
    )
    for hops in count(1):
        remaining_df = materialize(_expand_frontier(remaining_df))
        frontier_df = remaining_df.filter("origin IS NOT NULL")
        if frontier_df.isEmpty():
            break
        levels.append(frontier_df.selectExpr("node", f"{hops} AS hops", "origin"))
        if len(levels) > _LEVELS_PER_PLAN:
            levels = [materialize(union_all(levels).distinct())]
    return union_all(levels).distinct()


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return summarize(edges_df, ["node"], least="min(parent)")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent. Edges always point to the smaller node."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = left_join_lookup(edges_df, grandparents_df, "parent", "least")
    return joined_df.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined_df = left_join_lookup(edges_df, _get_min_parents(edges_df), "node", "least")
    rewired_df = joined_df.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return rewired_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes_df = summarize(
        endpoints_df, ["node"], tangled="any(has_parent) AND count(*) > 1"
    )
    return nodes_df.filter("tangled").isEmpty()


def _expand_frontier(memberships_df: DataFrame) -> DataFrame:
    """Propagate ``origin`` from the frontier (rows where it is set) to its neighbours.

    The old frontier is dropped from the result.
    """
    links_df = summarize(
        memberships_df.filter("origin IS NOT NULL"), ["link"], origin="min(origin)"
    )
    unvisited_df = memberships_df.filter("origin IS NULL").drop("origin")
    reached_df = summarize(
        null_safe_join(unvisited_df, links_df, ["link"]), ["node"], origin="min(origin)"
    )
    return left_join_lookup(unvisited_df, reached_df, "node", "origin")
