"""Project history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnull

from sitemart.model.sources import PROJECTS
from sitemart.model.spec import ORDER_COLUMN, RECEIVED_AT_COLUMN
from sitemart.operators.dedup import get_latest_per_key, top_n_per_key
from sitemart.operators.joins import union_all
from sitemart.operators.temporal import build_scd2_versions
from sitemart.plans.cleaning import apply_load_transforms

TRACKED_COLUMNS = ("project_name", "status", "planned_end_date", "budget_myr")

HISTORY_SCHEMA = (
    "project_id string, version_no int, project_name string, status string, planned_end_date date, "
    "budget_myr decimal(18,2), valid_from timestamp, valid_to timestamp, is_current boolean, "
    f"opened_increment int, closed_increment int, {ORDER_COLUMN} bigint"
)
"""Schema of the incremental history. ``ORDER_COLUMN`` comes from the row that opened a version."""


def project_history(cleaned_projects_df: DataFrame) -> DataFrame:
    """Build each project's SCD2 versions, with contiguous, non-overlapping arrival-time intervals.

    Values are compared after the load transforms, so a resent row or a sub-cent change creates no
    new version. Of a project's rows with the same arrival time, only the last is used.
    """
    deduped_df = get_latest_per_key(
        cleaned_projects_df, ["project_id", RECEIVED_AT_COLUMN], ORDER_COLUMN
    )
    versions_df = build_scd2_versions(
        apply_load_transforms(deduped_df, PROJECTS),
        "project_id",
        RECEIVED_AT_COLUMN,
        TRACKED_COLUMNS,
    )
    return versions_df.withColumn("is_current", isnull("valid_to"))


def merge_scd2_history(history_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge ``updates_df``, cleaned rows with an ``increment_no``, into the existing SCD2 history.

    Each existing version represents the row that opened it, so earlier source rows are not needed.
    A redelivered row changes neither its version nor that version's ``opened_increment``.
    """
    existing_df = history_df.withColumnsRenamed(
        {"valid_from": RECEIVED_AT_COLUMN, "opened_increment": "increment_no"}
    )
    combined_df = union_all([existing_df, apply_load_transforms(updates_df, PROJECTS)])
    dedup_keys = ["project_id", RECEIVED_AT_COLUMN]
    order_by = [desc(ORDER_COLUMN), "increment_no"]
    deduped_df = top_n_per_key(combined_df, dedup_keys, order_by, 1, "recency")
    versions_df = build_scd2_versions(
        deduped_df, *dedup_keys, TRACKED_COLUMNS, ["increment_no", ORDER_COLUMN]
    )
    return versions_df.selectExpr(
        *(
            "project_id",
            "version_no",
            *TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            ORDER_COLUMN,
        ),
        "valid_to IS NULL AS is_current",
        "increment_no AS opened_increment",
        "next_increment_no AS closed_increment",
    )
