"""The six reporting views.

Views are defined in Spark SQL so the warehouse can register the same definitions in its catalog.
All joins are inner, so projects without fact rows are excluded. The equipment, material and safety
views group by project name, which merges projects that share a name.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sitemart.functions.dates import date_from_key
from sitemart.functions.metrics import budget_consumed_pct, risk_tier
from sitemart.functions.numbers import rounded_mean, rounded_ratio, total
from sitemart.model import star
from sitemart.model.sources import IS_MATERIAL_COST
from sitemart.model.spec import Dimension, Fact, Source
from sitemart.plans.batch import Batch


@dataclass(frozen=True)
class View:
    """A query over one fact and its dimensions, with table name placeholders in ``template``."""

    name: str
    fact: Fact
    dimensions: tuple[Dimension, ...]
    template: str

    @property
    def tables(self) -> tuple[Fact | Dimension, ...]:
        return (self.fact, *self.dimensions)

    def sql(self, relations: Mapping[str, str]) -> str:
        """Render the view's SQL; ``relations`` maps each table name to its SQL reference."""
        return self.template.format_map(relations)

    def over_tables(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the view from star schema DataFrames keyed by table name."""
        dfs = {table.name: tables[table.name] for table in self.tables}
        return dfs[self.fact.name].sparkSession.sql(self.template, **dfs)

    def over_sources(self, source_dfs: Mapping[Source, DataFrame]) -> DataFrame:
        """Build the view directly from loaded source rows, without building the star schema.

        Natural keys replace surrogate keys and may be null, so the joins are null-safe. This has
        no effect on a stored star schema, where dimension keys are never null.
        """
        key_exprs = {
            d.natural_key: f"{d.natural_key} AS {d.key}" for d in self.dimensions
        }
        dfs = {
            self.fact.name: source_dfs[self.fact.source].selectExpr(
                "*", *key_exprs.values()
            )
        }
        for d in self.dimensions:
            dfs[d.name] = source_dfs[d.source].selectExpr("*", key_exprs[d.natural_key])
        return self.over_tables(dfs)

    def over_batch(self, batch: Batch) -> DataFrame:
        """Preview the view's result as if ``batch`` were published."""
        return self.over_sources(
            {table.source: batch.loaded(table.source) for table in self.tables}
        )


# The date and both percentages are independent maxima and may come from different reports.
PROGRESS_SUMMARY = View(
    "vw_project_progress_summary",
    star.FACT_PROGRESS,
    (star.DIM_PROJECT,),
    f"""
    WITH reported AS (
      SELECT project_key,
             max(date_key) AS last_day,
             max(planned_progress_pct) AS planned,
             max(actual_progress_pct) AS actual,
             {total("delay_hours")} AS delay,
             {rounded_mean("workers_on_site", "decimal(10,0)")} AS workforce
      FROM {{fact_project_progress}}
      GROUP BY project_key
    )
    SELECT project_id, project_name, project_type,
           {date_from_key("last_day")} AS latest_report_date,
           planned AS planned_progress_pct,
           actual AS actual_progress_pct,
           actual - planned AS schedule_variance_pct,
           delay AS total_delay_hours,
           CAST(workforce AS bigint) AS avg_workers_on_site
    FROM reported JOIN {{dim_project}} project ON reported.project_key <=> project.project_key
    """,
)

BUDGET_VS_ACTUAL = View(
    "vw_budget_vs_actual",
    star.FACT_COSTS,
    (star.DIM_PROJECT,),
    f"""
    WITH spent AS (
      SELECT project_key,
             {total("planned_cost_myr")} AS planned_cost_myr,
             {total("actual_cost_myr")} AS actual_cost_myr,
             {total("budget_variance_myr")} AS budget_variance_myr
      FROM {{fact_project_costs}}
      GROUP BY project_key
    )
    SELECT project_id, project_name, budget_myr,
           planned_cost_myr, actual_cost_myr, budget_variance_myr,
           {budget_consumed_pct("actual_cost_myr", "budget_myr")} AS budget_consumed_pct
    FROM spent JOIN {{dim_project}} project ON spent.project_key <=> project.project_key
    """,
)

EQUIPMENT_UTILIZATION = View(
    "vw_equipment_utilization",
    star.FACT_USAGE,
    (star.DIM_PROJECT, star.DIM_EQUIPMENT),
    f"""
    WITH used AS (
      SELECT project_key, equipment_key,
             count(utilization_pct) AS records,
             {total("utilization_pct")} AS utilization,
             {total("operating_hours")} AS operating,
             {total("idle_hours")} AS idle,
             {total("fuel_consumed_litres")} AS fuel,
             {total("maintenance_cost_myr")} AS maintenance
      FROM {{fact_equipment_usage}}
      GROUP BY project_key, equipment_key
    )
    SELECT project_name, equipment_id, equipment_name, equipment_type,
           {rounded_ratio(total("utilization"), "sum(records)", "decimal(6,2)")}
             AS avg_utilization_pct,
           {total("operating")} AS total_operating_hours,
           {total("idle")} AS total_idle_hours,
           {total("fuel")} AS fuel_consumed_litres,
           {total("maintenance")} AS maintenance_cost_myr
    FROM used
    JOIN {{dim_project}} project ON used.project_key <=> project.project_key
    JOIN {{dim_equipment}} machine ON used.equipment_key <=> machine.equipment_key
    GROUP BY ALL
    """,
)

MATERIAL_CONSUMPTION = View(
    "vw_material_consumption",
    star.FACT_COSTS,
    (star.DIM_PROJECT, star.DIM_MATERIAL),
    f"""
    WITH bought AS (
      SELECT project_key, material_key,
             {total("quantity")} AS units,
             {total("actual_cost_myr")} AS paid
      FROM {{fact_project_costs}}
      WHERE {IS_MATERIAL_COST}
      GROUP BY project_key, material_key
    )
    SELECT project_name, material_id, material_name, category, unit,
           {total("units")} AS quantity_consumed,
           {total("paid")} AS actual_material_cost_myr,
           {rounded_ratio(total("paid"), total("units"))} AS realized_unit_cost_myr
    FROM bought
    JOIN {{dim_project}} project ON bought.project_key <=> project.project_key
    JOIN {{dim_material}} material ON bought.material_key <=> material.material_key
    GROUP BY ALL
    """,
)

SAFETY_SUMMARY = View(
    "vw_safety_incident_summary",
    star.FACT_INCIDENTS,
    (star.DIM_PROJECT,),
    f"""
    WITH harmed AS (
      SELECT project_key, severity,
             count(*) AS incidents,
             sum(lost_time_days) AS days_lost,
             {total("medical_cost_myr")} AS treatment,
             count_if(reportable) AS notifiable
      FROM {{fact_safety_incidents}}
      GROUP BY project_key, severity
    )
    SELECT project_name, severity,
           sum(incidents) AS incident_count,
           sum(days_lost) AS lost_time_days,
           {total("treatment")} AS medical_cost_myr,
           sum(notifiable) AS reportable_incidents
    FROM harmed JOIN {{dim_project}} project ON harmed.project_key <=> project.project_key
    GROUP BY ALL
    """,
)

# A project has at most one report per day, so max_by on date_key has no ties.
DELAY_RISK = View(
    "vw_project_delay_risk",
    star.FACT_PROGRESS,
    (star.DIM_PROJECT,),
    f"""
    WITH standing AS (
      SELECT project_key,
             max(date_key) AS last_day,
             max_by(actual_progress_pct, date_key) AS actual_progress_pct,
             max_by(schedule_variance_pct, date_key) AS schedule_variance_pct,
             {total("delay_hours")} AS delay_hours
      FROM {{fact_project_progress}}
      GROUP BY project_key
    )
    SELECT project_id, project_name,
           {date_from_key("last_day")} AS assessment_date,
           actual_progress_pct, schedule_variance_pct, delay_hours,
           {risk_tier("schedule_variance_pct", "delay_hours")} AS delay_risk
    FROM standing JOIN {{dim_project}} project ON standing.project_key <=> project.project_key
    """,
)

VIEWS = (
    PROGRESS_SUMMARY,
    BUDGET_VS_ACTUAL,
    EQUIPMENT_UTILIZATION,
    MATERIAL_CONSUMPTION,
    SAFETY_SUMMARY,
    DELAY_RISK,
)
