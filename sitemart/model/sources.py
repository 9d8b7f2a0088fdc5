"""Definitions of the ten sources: columns, record keys, defaults, load and quarantine rules.

Amounts are in MYR, percentages range from 0 to 100 and progress percentages are cumulative.
"""

from pyspark.sql.types import BooleanType, DateType, IntegerType

from sitemart.functions import metrics
from sitemart.model.spec import (
    HOURS_IN_DAY,
    NON_NEGATIVE,
    PERCENT,
    Bounds,
    Field,
    QuarantineRule,
    Source,
    number,
    text,
)

ID_LENGTH = 20


def _build_master_source(name: str, id_column: str, *attributes: Field) -> Source:
    key = (id_column,)
    return Source(
        name, key, (text(id_column, ID_LENGTH, required=True), *attributes), key
    )


PROJECTS = _build_master_source(
    "projects",
    "project_id",
    text("project_name", 200, required=True, default="Unknown Project"),
    text("project_type", 50, required=True),
    text("status", 30, required=True),
    Field("start_date", DateType(), required=True),
    Field("planned_end_date", DateType(), required=True),
    number("budget_myr", 18, 2, NON_NEGATIVE, required=True),
    text("client_name", 150, required=True),
)

SITES = _build_master_source(
    "sites",
    "site_id",
    text("project_id", ID_LENGTH, required=True),
    text("site_name", 200, required=True),
    text("city", 80, required=True),
    text("state", 80, required=True),
    number("latitude", 10, 7),
    number("longitude", 10, 7),
    number("site_area_hectares", 12, 2),
)

CONTRACTORS = _build_master_source(
    "contractors",
    "contractor_id",
    text("contractor_name", 200, required=True),
    text("specialization", 100),
    text("cidb_grade", 10),
    number("safety_rating", 5, 2, PERCENT),
)

WORKERS = _build_master_source(
    "workers",
    "worker_id",
    text("worker_name", 150, required=True),
    text("contractor_id", ID_LENGTH, required=True),
    text("trade", 80, required=True, default="General Worker"),
    text("skill_level", 40),
    text("employment_type", 40),
)

EQUIPMENT = _build_master_source(
    "equipment",
    "equipment_id",
    text("equipment_name", 150, required=True),
    text("equipment_type", 80, required=True),
    text("manufacturer", 80),
    text("model", 50),
    text("ownership_type", 30),
    text("status", 30, default="Available"),
    number("hourly_rate_myr", 12, 2, NON_NEGATIVE),
)

MATERIALS = _build_master_source(
    "materials",
    "material_id",
    text("material_name", 160, required=True),
    text("category", 80),
    text("unit", 30, required=True),
    number("unit_cost_myr", 14, 2, NON_NEGATIVE),
    text("supplier_name", 160),
)

PROGRESS = Source(
    "daily_progress",
    record_key=("project_id", "report_date"),
    unique_key=("project_id", "report_date"),
    fields=(
        text("report_id"),
        text("project_id"),
        Field("report_date", DateType()),
        number("planned_progress_pct", 6, 2, PERCENT, required=True),
        number("actual_progress_pct", 6, 2, PERCENT, required=True),
        number("work_completed_qty", 14, 2, required=True),
        Field("workers_on_site", IntegerType(), required=True, bounds=NON_NEGATIVE),
        text("weather", 30, default="Unknown"),
        number("delay_hours", 8, 2, NON_NEGATIVE, required=True),
    ),
    quarantine=QuarantineRule(
        "invalid_date_progress_or_worker_count",
        "report_date",
        within=(("planned_progress_pct", PERCENT), ("actual_progress_pct", PERCENT)),
        non_negative=("workers_on_site",),
    ),
    derived=(
        number(
            "schedule_variance_pct",
            precision=7,
            scale=2,
            formula=metrics.schedule_variance(
                "actual_progress_pct", "planned_progress_pct"
            ),
        ),
        number(
            "completion_ratio",
            precision=6,
            scale=4,
            bounds=Bounds(0, 1),
            formula=metrics.completion_ratio("actual_progress_pct"),
        ),
    ),
)

COSTS = Source(
    "project_costs",
    record_key=("cost_id",),
    fields=(
        text("cost_id"),
        text("project_id"),
        text("contractor_id"),
        text("material_id"),
        Field("cost_date", DateType()),
        text("cost_category", 50, required=True),
        number("planned_cost_myr", 18, 2, NON_NEGATIVE, required=True),
        number("actual_cost_myr", 18, 2, NON_NEGATIVE, required=True),
        number("quantity", 16, 2, NON_NEGATIVE, required=True),
    ),
    quarantine=QuarantineRule(
        "invalid_date_or_negative_cost",
        "cost_date",
        non_negative=("planned_cost_myr", "actual_cost_myr"),
    ),
    derived=(
        number(
            "budget_variance_myr",
            precision=18,
            scale=2,
            formula=metrics.budget_variance("planned_cost_myr", "actual_cost_myr"),
        ),
    ),
)

USAGE = Source(
    "equipment_usage",
    record_key=("usage_id",),
    unique_key=("equipment_id", "project_id", "usage_date"),
    fields=(
        text("usage_id"),
        text("project_id"),
        text("equipment_id"),
        Field("usage_date", DateType()),
        number("operating_hours", 6, 2, HOURS_IN_DAY, required=True),
        number("idle_hours", 6, 2, HOURS_IN_DAY, required=True),
        number("available_hours", 6, 2, HOURS_IN_DAY, required=True),
        number("fuel_consumed_litres", 12, 2, NON_NEGATIVE, required=True),
        number("maintenance_cost_myr", 14, 2, NON_NEGATIVE, required=True),
    ),
    quarantine=QuarantineRule(
        "invalid_date_or_equipment_hours",
        "usage_date",
        within=(("operating_hours", HOURS_IN_DAY),),
        non_negative=("idle_hours",),
    ),
    derived=(
        number(
            "utilization_pct",
            precision=6,
            scale=2,
            bounds=PERCENT,
            formula=metrics.utilization_pct("operating_hours", "available_hours"),
        ),
    ),
)

INCIDENTS = Source(
    "safety_incidents",
    record_key=("incident_id",),
    fields=(
        text("incident_id"),
        text("project_id"),
        text("site_id"),
        text("contractor_id"),
        text("worker_id"),
        Field("incident_date", DateType()),
        text("incident_type", 80, required=True),
        text("severity", 30, required=True),
        Field("lost_time_days", IntegerType(), required=True, bounds=NON_NEGATIVE),
        number("medical_cost_myr", 14, 2, NON_NEGATIVE, required=True),
        Field("reportable", BooleanType(), required=True),
    ),
    quarantine=QuarantineRule(
        "invalid_date_or_negative_measure",
        "incident_date",
        non_negative=("lost_time_days", "medical_cost_myr"),
    ),
)

MASTERS = (PROJECTS, SITES, CONTRACTORS, WORKERS, EQUIPMENT, MATERIALS)
TRANSACTIONS = (PROGRESS, COSTS, USAGE, INCIDENTS)
SOURCES = MASTERS + TRANSACTIONS

IS_MATERIAL_COST = "cost_category = 'Material'"
"""SQL predicate for material costs. The match is case- and whitespace-sensitive."""
