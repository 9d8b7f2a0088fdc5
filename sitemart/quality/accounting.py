"""Row count reconciliation: classify every input row as replaced, rejected or kept."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitemart.frames import create_literal_df
from sitemart.functions.metrics import reject_ratio
from sitemart.functions.text import literal
from sitemart.model.sources import SOURCES
from sitemart.model.spec import ORDER_COLUMN, Source
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import union_all
from sitemart.plans.batch import Batch
from sitemart.plans.cleaning import REJECTED

RECORD_KEY_COLUMNS = ["source_name", "record_id", "record_date"]


def get_record_versions(batch: Batch, source: Source, *extra_exprs: str) -> DataFrame:
    """Select each row's record key, position and ``rejected`` flag into a common schema.

    The results can be unioned to deduplicate many sources with one shuffle of only a few columns.
    """
    record_id, record_date = (*source.record_key, "NULL")[:2]
    return batch.cleaned(source).selectExpr(
        f"{literal(source.name)} AS source_name",
        f"{record_id} AS record_id",
        f"CAST({record_date} AS date) AS record_date",
        ORDER_COLUMN,
        REJECTED,
        *extra_exprs,
    )


def reconcile_row_counts(batch: Batch) -> DataFrame:
    """Return row counts by outcome for each source, including empty ones, plus a ``total`` row.

    Replaced rows count as accepted: only quarantined rows count as rejects in the reject ratio.
    """
    records_df = summarize(
        union_all(get_record_versions(batch, source) for source in SOURCES),
        RECORD_KEY_COLUMNS,
        versions="count(*)",
        rejected=f"max_by({REJECTED}, {ORDER_COLUMN})",
    )
    counts_df = summarize(
        records_df,
        ["source_name"],
        input_rows="sum(versions)",
        rejected_rows="count_if(rejected)",
        kept_rows="count_if(NOT rejected)",
    )
    source_names_df = create_literal_df(
        batch.spark, [(source.name,) for source in SOURCES], "source_name string"
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts_df.columns[1:]
    )
    return (
        union_all([counts_df, source_names_df])
        .rollup("source_name")
        .agg(*sum_exprs)
        .selectExpr(
            "coalesce(source_name, 'total') AS source_name",
            "input_rows",
            "input_rows - rejected_rows - kept_rows AS replaced_rows",
            "rejected_rows",
            "kept_rows",
            "input_rows - rejected_rows AS accepted_rows",
            f"{reject_ratio('rejected_rows', 'input_rows')} AS reject_ratio",
        )
    )
