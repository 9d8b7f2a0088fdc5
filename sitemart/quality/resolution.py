"""Track invalid records until they are corrected."""

from pyspark.sql import DataFrame

from sitemart.model.sources import TRANSACTIONS
from sitemart.model.spec import ORDER_COLUMN, RECEIVED_AT_COLUMN
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import null_safe_join, left_join_lookup, union_all
from sitemart.operators.numbering import add_global_row_number
from sitemart.plans.batch import Batch
from sitemart.plans.cleaning import REJECTED
from sitemart.quality.accounting import RECORD_KEY_COLUMNS, get_record_versions
from sitemart.storage.scratch import materialize

_MICROSECONDS_PER_DAY = 86_400e6


def build_quarantine_cases(batch: Batch) -> DataFrame:
    """Return one row per case: a run of consecutive invalid versions of a transaction record.

    A case is resolved when the record's next valid version arrives. An open case's age is measured
    up to its source's latest arrival. ``displaced_valid`` is true if the case superseded a valid
    version.

    Only records with an invalid version are sorted. Row numbers are global rather than windowed
    per record, so a skewed key is spread across tasks. Runs are then found with gaps-and-islands:
    within a run, the overall row number minus the row number among invalid rows is constant.
    """
    versions_df = union_all(
        get_record_versions(batch, s, "project_id", RECEIVED_AT_COLUMN)
        for s in TRANSACTIONS
    )
    rejected_keys_df = materialize(
        versions_df.filter(REJECTED).select(*RECORD_KEY_COLUMNS).distinct()
    )
    affected_df = materialize(
        null_safe_join(versions_df, rejected_keys_df, RECORD_KEY_COLUMNS, "semi")
    )
    history_df = add_global_row_number(
        affected_df, [*RECORD_KEY_COLUMNS, ORDER_COLUMN], "place"
    )
    cases_df = summarize(
        add_global_row_number(history_df.filter(REJECTED), ["place"], "invalid_place"),
        [*RECORD_KEY_COLUMNS, "place - invalid_place AS run"],
        opening=f"min(struct({ORDER_COLUMN}, project_id, {RECEIVED_AT_COLUMN} AS opened_at))",
        invalid_rows="count(*)",
        place_before="min(place) - 1",
        place_after="max(place) + 1",
    )
    prev_df = history_df.selectExpr(
        *RECORD_KEY_COLUMNS, "place AS place_before", "true AS preceded"
    )
    next_df = history_df.selectExpr(
        *RECORD_KEY_COLUMNS,
        "place AS place_after",
        f"{RECEIVED_AT_COLUMN} AS resolved_at",
    )
    cases_df = null_safe_join(
        cases_df, prev_df, [*RECORD_KEY_COLUMNS, "place_before"], "left"
    )
    cases_df = null_safe_join(
        cases_df, next_df, [*RECORD_KEY_COLUMNS, "place_after"], "left"
    )
    latest_arrivals_df = summarize(
        versions_df, ["source_name"], last_landing=f"max({RECEIVED_AT_COLUMN})"
    )
    age_expr = "unix_micros(coalesce(resolved_at, last_landing)) - unix_micros(opening.opened_at)"
    return left_join_lookup(
        cases_df, latest_arrivals_df, "source_name", "last_landing"
    ).selectExpr(
        "source_name",
        "opening.*",
        "invalid_rows",
        "preceded IS NOT NULL AS displaced_valid",
        "resolved_at",
        f"({age_expr}) / {_MICROSECONDS_PER_DAY}D AS age_days",
    )
