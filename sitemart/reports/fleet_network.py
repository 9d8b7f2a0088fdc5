"""Graph reports on dependencies between projects that share equipment."""

from pyspark.sql import DataFrame

from sitemart.operators.aggregate import summarize
from sitemart.operators.graph import connected_components, find_nearest_origins
from sitemart.operators.joins import left_join_lookup, union_all
from sitemart.storage.scratch import materialize


def shared_equipment_groups(usage: DataFrame) -> DataFrame:
    """Group projects into connected components linked by shared equipment.

    ``group_id`` is the lowest project id in the component.
    """
    assignments = _get_equipment_assignments(usage)
    components = connected_components(assignments)
    # Attribute each machine to one project to avoid double counting, then pre-aggregate by
    # project before the join.
    machine_projects = summarize(assignments, ["link"], node="min(node)")
    machine_counts = summarize(machine_projects, ["node"], machines="count(*)")
    component_sizes = summarize(
        union_all(
            [
                components,
                left_join_lookup(machine_counts, components, "node", "component"),
            ]
        ),
        ["component"],
        group_projects="count_if(machines IS NULL)",
        group_machines="sum(machines)",
    )
    return left_join_lookup(
        components, component_sizes, "component", "group_projects", "group_machines"
    ).selectExpr(
        "node AS project_id",
        "component AS group_id",
        "group_projects",
        "group_machines",
    )


def delay_exposure(usage: DataFrame, delay_risk: DataFrame) -> DataFrame:
    """Count shared-equipment hops from each project to the nearest one with high delay risk.

    Projects with no path to a high-risk project have null ``hops`` and ``origin_project_id``.
    """
    assignments = _get_equipment_assignments(usage)
    origins = (
        delay_risk.filter("delay_risk = 'High'")
        .selectExpr("project_id AS node")
        .dropna()
    )
    nearest_origins = find_nearest_origins(assignments, origins)
    return summarize(
        union_all([nearest_origins, assignments.select("node")]),
        ["node AS project_id"],
        hops="min(hops)",
        origin_project_id="min(origin)",
    )


def _get_equipment_assignments(usage: DataFrame) -> DataFrame:
    edges = usage.selectExpr("project_id AS node", "equipment_id AS link")
    return materialize(edges.dropna().distinct())
