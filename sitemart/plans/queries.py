"""Entry points that build parts of the star schema from the Parquet sources in ``source_dir``."""

from pyspark.sql import DataFrame, SparkSession

from sitemart.concurrency import for_each
from sitemart.functions.text import format_identifier
from sitemart.model import star
from sitemart.model.sources import COSTS, INCIDENTS, TRANSACTIONS
from sitemart.model.spec import ORDER_COLUMN, Fact
from sitemart.operators.joins import union_all
from sitemart.operators.numbering import add_global_row_number
from sitemart.plans.batch import Batch
from sitemart.plans.star import (
    build_calendar,
    build_dimension,
    build_facts,
    build_key_maps,
    link,
    count_rows_by_date,
)


def dim_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each project, with parsed dates and a default name."""
    return build_dimension(Batch.from_parquet(spark, source_dir), star.DIM_PROJECT)


def dim_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each site, with its location and area."""
    return build_dimension(Batch.from_parquet(spark, source_dir), star.DIM_SITE)


def dim_contractor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each contractor, with its grade and safety rating."""
    return build_dimension(Batch.from_parquet(spark, source_dir), star.DIM_CONTRACTOR)


def dim_worker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each worker, with a default trade."""
    return build_dimension(Batch.from_parquet(spark, source_dir), star.DIM_WORKER)


def dim_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each equipment record, with a default status."""
    return build_dimension(Batch.from_parquet(spark, source_dir), star.DIM_EQUIPMENT)


def dim_material(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each material, with its unit and standard cost."""
    return build_dimension(Batch.from_parquet(spark, source_dir), star.DIM_MATERIAL)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date dimension, with one row per distinct valid transaction date."""
    return build_calendar(
        count_rows_by_date(Batch.from_parquet(spark, source_dir), TRANSACTIONS)
    )


def fact_project_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one valid report per project and day, with schedule variance and completion ratio."""
    return _build_fact(spark, source_dir, star.FACT_PROGRESS)


def fact_project_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each cost entry, if valid, with its budget variance."""
    return _build_fact(spark, source_dir, star.FACT_COSTS)


def fact_equipment_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each usage record, if valid, with its utilisation."""
    return _build_fact(spark, source_dir, star.FACT_USAGE)


def fact_safety_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated, valid incidents with project, site, contractor and worker keys."""
    return _build_fact(spark, source_dir, star.FACT_INCIDENTS)


def member_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map IDs to surrogate keys for all six master sources, for systems that only have the IDs."""
    key_maps = build_key_maps(
        Batch.from_parquet(spark, source_dir), star.MASTER_DIMENSIONS
    )
    return union_all(
        key_map_df.selectExpr(
            f"'{dimension.name}' AS table_name",
            f"{dimension.natural_key} AS natural_id",
            f"{dimension.key} AS surrogate_key",
        )
        for dimension, key_map_df in key_maps.items()
    )


def record_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each fact row's surrogate key to its source row position, for lineage tracing."""
    batch = Batch.from_parquet(spark, source_dir)

    def build_fact_key_map(fact: Fact) -> DataFrame:
        positions_df = batch.kept(fact.source).selectExpr(
            f"'{fact.name}' AS table_name", ORDER_COLUMN
        )
        return add_global_row_number(positions_df, [ORDER_COLUMN], "surrogate_key")

    return union_all(for_each(spark, star.FACTS, build_fact_key_map).values())


def incident_key_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each kept incident's four natural keys and surrogate keys (null if unmatched)."""
    batch = Batch.from_parquet(spark, source_dir)
    dimensions = star.FACT_INCIDENTS.dimensions
    key_cols = (column for d in dimensions for column in (d.natural_key, d.key))
    return link(batch.kept(INCIDENTS), build_key_maps(batch, dimensions)).select(
        "incident_id", *key_cols
    )


def last_cost_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each cost entry, unrounded, with its ``rejected`` flag."""
    return Batch.from_parquet(spark, source_dir).last_rows(COSTS)


def worker_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the worker dimension sorted by worker ID for export."""
    return dim_worker(spark, source_dir).orderBy(star.DIM_WORKER.key)


def coded_workforce(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return workers with sequential codes such as ``WRK0007``, for badges and printed rosters.

    The code is the worker's formatted surrogate key, so it is short but not anonymous.
    """
    code_expr = format_identifier("WRK", star.DIM_WORKER.key)
    return dim_worker(spark, source_dir).selectExpr(
        f"{code_expr} AS worker_code",
        "contractor_id",
        "trade",
        "skill_level",
        "employment_type",
    )


def _build_fact(spark: SparkSession, source_dir: str, fact: Fact) -> DataFrame:
    return build_facts(Batch.from_parquet(spark, source_dir), [fact])[fact]
