"""Referential integrity checks between facts and dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sitemart.frames import create_literal_df
from sitemart.model.spec import Fact
from sitemart.model.star import DIM_DATE, DIMENSIONS, FACTS, MASTER_DIMENSIONS
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import null_safe_join, union_all
from sitemart.plans.batch import Batch


def audit_unresolved_ids(batch: Batch) -> DataFrame:
    """For each transaction id column, count the rows whose id is missing from the master data.

    Rows are aggregated by id before joining the master data, so a hot key is looked up only once.
    An optional id may be null and never ``blocks`` the load.
    """

    def unpivot_ids(fact: Fact, df: DataFrame, is_accepted: bool) -> DataFrame:
        stack_args = ", ".join(
            f"'{d.natural_key}', {d.natural_key}, {d in fact.optional}"
            for d in fact.dimensions
        )
        return df.selectExpr(
            f"'{fact.source.name}' AS source_name",
            f"stack({len(fact.dimensions)}, {stack_args}) AS (id_column, id, optional)",
            f"{is_accepted} AS kept",
        )

    id_counts_df = summarize(
        union_all(
            unpivot_ids(fact, df, is_accepted)
            for fact in FACTS
            for df, is_accepted in (
                (batch.raw(fact.source), False),
                (batch.kept(fact.source), True),
            )
        ),
        ["source_name", "id_column", "optional", "id"],
        all_rows="count_if(NOT kept)",
        kept_rows="count_if(kept)",
    )
    master_ids_df = union_all(
        batch.raw(d.source).selectExpr(
            f"'{d.natural_key}' AS id_column", f"{d.natural_key} AS id", "true AS known"
        )
        for d in MASTER_DIMENSIONS
    ).distinct()
    id_columns_df = create_literal_df(
        batch.spark,
        [
            (f.source.name, d.natural_key, d in f.optional)
            for f in FACTS
            for d in f.dimensions
        ],
        "source_name string, id_column string, optional boolean",
    )
    unresolved_filter = "FILTER (WHERE known IS NULL AND NOT (optional AND id IS NULL))"
    counts_df = summarize(
        union_all(
            [
                null_safe_join(
                    id_counts_df, master_ids_df, ["id_column", "id"], "left"
                ),
                id_columns_df,
            ]
        ),
        ["source_name", "id_column", "optional"],
        kept_rows="coalesce(sum(kept_rows), 0)",
        all_unresolved=f"coalesce(sum(all_rows) {unresolved_filter}, 0)",
        kept_unresolved=f"coalesce(sum(kept_rows) {unresolved_filter}, 0)",
    )
    return counts_df.selectExpr(
        "* EXCEPT (optional)", "kept_unresolved > 0 AND NOT optional AS blocks"
    )


def audit_stored_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate a stored star schema's fourteen foreign keys and count unused dimension members."""
    key_columns = {
        fact: [d.key for d in (*fact.dimensions, DIM_DATE)] for fact in FACTS
    }
    fact_keys_df = union_all(
        tables[fact.name]
        .selectExpr(f"'{fact.name}' AS fact_name", *keys)
        .unpivot("fact_name", keys, "key_column", "key")
        for fact, keys in key_columns.items()
    )
    fact_counts_df = summarize(
        fact_keys_df, ["fact_name", "key_column", "key"], fact_rows="count(*)"
    )
    dim_keys_df = union_all(
        tables[d.name].selectExpr(f"'{d.key}' AS key_column", f"{d.key} AS key")
        for d in DIMENSIONS
    )
    dim_counts_df = summarize(
        dim_keys_df, ["key_column", "key"], member_rows="count(*)"
    )
    key_columns_df = create_literal_df(
        dim_keys_df.sparkSession,
        [(fact.name, key) for fact, keys in key_columns.items() for key in keys],
        "fact_name string, key_column string",
    )
    counts_df = summarize(
        union_all(
            [
                fact_counts_df.join(dim_counts_df, ["key_column", "key"], "left"),
                key_columns_df,
            ]
        ),
        ["fact_name", "key_column"],
        checked_rows="sum(fact_rows) FILTER (WHERE key IS NOT NULL)",
        null_keys="sum(fact_rows) FILTER (WHERE key IS NULL)",
        violations="sum(fact_rows) FILTER (WHERE key IS NOT NULL AND member_rows IS NULL)",
        used_members="sum(member_rows)",
    )
    dim_totals_df = summarize(dim_keys_df, ["key_column"], all_members="count(*)")
    return (
        counts_df.join(dim_totals_df, "key_column", "left")
        .fillna(0)
        .selectExpr(
            "fact_name",
            "key_column",
            "checked_rows",
            "null_keys",
            "violations",
            "all_members - used_members AS unused_members",
        )
    )
