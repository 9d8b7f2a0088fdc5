"""Drill through from dashboard metrics to fact rows in the published catalog tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitemart.model import star
from sitemart.model.spec import Dimension, Fact
from sitemart.operators.joins import union_all
from sitemart.warehouse.catalog import CatalogSchema

# The measure column that dashboards use from each fact table.
MEASURES = {
    star.FACT_PROGRESS: "actual_progress_pct",
    star.FACT_COSTS: "actual_cost_myr",
    star.FACT_USAGE: "operating_hours",
    star.FACT_INCIDENTS: "medical_cost_myr",
}


def drill_through(
    schema: CatalogSchema, period: tuple[date, date], project_id: str, material_id: str
) -> DataFrame:
    """Return the fact rows matching each of four independent filters.

    The filters select an inclusive period, a project, a material and the period's reportable
    incidents. Each compares a stored column with a literal, so the period filter prunes month
    partitions and the others skip files using min/max statistics.
    """
    period_filter = "date_key BETWEEN {:%Y%m%d} AND {:%Y%m%d}".format(*period)
    filters: dict[str, tuple[Iterable[Fact], str]] = {
        "period": (MEASURES, period_filter),
        "project": (
            MEASURES,
            _dimension_filter_sql(schema, star.DIM_PROJECT, project_id),
        ),
        "material": (
            [star.FACT_COSTS],
            _dimension_filter_sql(schema, star.DIM_MATERIAL, material_id),
        ),
        "reportable": ([star.FACT_INCIDENTS], f"{period_filter} AND reportable"),
    }
    tables = {fact: schema.read(fact.name) for fact in MEASURES}
    return union_all(
        tables[fact]
        .filter(condition)
        .selectExpr(
            f"'{name}' AS filter_name",
            f"'{fact.name}' AS fact_name",
            f"{fact.key} AS own_key",
            "project_key",
            "date_key",
            f"CAST({MEASURES[fact]} AS decimal(18,2)) AS measure",
        )
        for name, (facts, condition) in filters.items()
        for fact in facts
    )


def _dimension_filter_sql(
    schema: CatalogSchema, dimension: Dimension, natural_id: str
) -> str:
    """Build a SQL predicate that selects the fact rows for a dimension member.

    The surrogate key is looked up first so the predicate can be pushed down to the scan.
    """
    member = schema.read(dimension.name).filter(
        col(dimension.natural_key).eqNullSafe(natural_id)
    )
    key_row = member.select(dimension.key).first()
    return f"{dimension.key} = {key_row[0]}" if key_row else "false"
