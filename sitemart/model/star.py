"""The star schema: seven dimensions and four facts."""

from collections.abc import Collection

from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, ShortType

from sitemart.model import sources
from sitemart.model.spec import Dimension, Fact, Field, Source, Table, text


def _key_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, IntegerType()) for name in names)


def _build_dimension(name: str, surrogate_key: str, source: Source) -> Dimension:
    return Dimension(name, _key_fields(surrogate_key) + source.fields, source)


DIM_PROJECT = _build_dimension("dim_project", "project_key", sources.PROJECTS)
DIM_SITE = _build_dimension("dim_site", "site_key", sources.SITES)
DIM_CONTRACTOR = _build_dimension(
    "dim_contractor", "contractor_key", sources.CONTRACTORS
)
DIM_WORKER = _build_dimension("dim_worker", "worker_key", sources.WORKERS)
DIM_EQUIPMENT = _build_dimension("dim_equipment", "equipment_key", sources.EQUIPMENT)
DIM_MATERIAL = _build_dimension("dim_material", "material_key", sources.MATERIALS)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", IntegerType()),
        Field("full_date", DateType()),
        Field("day", ShortType()),
        Field("month", ShortType()),
        text("month_name"),
        Field("quarter", ShortType()),
        Field("year", ShortType()),
        Field("week_of_year", ShortType()),
        text("day_of_week"),
        Field("is_weekend", BooleanType()),
    ),
)

FACT_PROGRESS = Fact(
    "fact_project_progress",
    (
        Field("progress_key", LongType()),
        *_key_fields("project_key", "date_key"),
        *sources.PROGRESS.pick(
            "planned_progress_pct",
            "actual_progress_pct",
            "schedule_variance_pct",
            "completion_ratio",
            "work_completed_qty",
            "workers_on_site",
            "weather",
            "delay_hours",
        ),
    ),
    sources.PROGRESS,
    dimensions=(DIM_PROJECT,),
)

FACT_COSTS = Fact(
    "fact_project_costs",
    (
        Field("cost_key", LongType()),
        *_key_fields("project_key", "date_key", "contractor_key", "material_key"),
        *sources.COSTS.pick(
            "cost_category",
            "planned_cost_myr",
            "actual_cost_myr",
            "budget_variance_myr",
            "quantity",
        ),
    ),
    sources.COSTS,
    dimensions=(DIM_PROJECT, DIM_CONTRACTOR, DIM_MATERIAL),
    optional=(DIM_MATERIAL,),
)

FACT_USAGE = Fact(
    "fact_equipment_usage",
    (
        Field("usage_key", LongType()),
        *_key_fields("project_key", "equipment_key", "date_key"),
        *sources.USAGE.pick(
            "operating_hours",
            "idle_hours",
            "available_hours",
            "utilization_pct",
            "fuel_consumed_litres",
            "maintenance_cost_myr",
        ),
    ),
    sources.USAGE,
    dimensions=(DIM_PROJECT, DIM_EQUIPMENT),
)

FACT_INCIDENTS = Fact(
    "fact_safety_incidents",
    (
        Field("incident_key", LongType()),
        *_key_fields(
            "project_key", "site_key", "contractor_key", "worker_key", "date_key"
        ),
        *sources.INCIDENTS.pick(
            "incident_type",
            "severity",
            "lost_time_days",
            "medical_cost_myr",
            "reportable",
        ),
    ),
    sources.INCIDENTS,
    dimensions=(DIM_PROJECT, DIM_SITE, DIM_CONTRACTOR, DIM_WORKER),
)

MASTER_DIMENSIONS = (
    DIM_PROJECT,
    DIM_SITE,
    DIM_CONTRACTOR,
    DIM_WORKER,
    DIM_EQUIPMENT,
    DIM_MATERIAL,
)
DIMENSIONS = (*MASTER_DIMENSIONS, DIM_DATE)
FACTS = (FACT_PROGRESS, FACT_COSTS, FACT_USAGE, FACT_INCIDENTS)

TABLES = DIMENSIONS + FACTS
"""All eleven tables in load order: dimensions precede the facts that reference them."""


def require_all_tables(table_names: Collection[str]) -> None:
    """Raise if any table is missing, since a partial load would leave keys inconsistent."""
    missing = [table.name for table in TABLES if table.name not in table_names]
    if missing:
        raise ValueError(
            f"A load needs the whole star, but lacks: {', '.join(missing)}"
        )
