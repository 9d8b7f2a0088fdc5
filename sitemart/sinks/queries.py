"""Entry points that write tables built from the Parquet sources in ``source_dir``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sitemart.concurrency import for_each
from sitemart.frames import create_literal_df
from sitemart.model.spec import ORDER_COLUMN
from sitemart.model.star import FACTS
from sitemart.operators.aggregate import (
    compare_versions,
    compute_fingerprints,
    summarize,
)
from sitemart.operators.joins import union_all
from sitemart.plans.batch import Batch
from sitemart.plans.star import build_facts, build_star
from sitemart.sinks.clustered import ClusteredFacts
from sitemart.sinks.csv_files import read_csv, write_csv
from sitemart.storage.scratch import materialize, create_scratch_dir, temporary_stages


def clustered_fact_write(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four clustered fact tables and return statistics for each month partition."""
    fact_store = ClusteredFacts(
        spark, output_dir or create_scratch_dir(spark, "clustered")
    )
    fact_store.replace(build_facts(Batch.from_parquet(spark, source_dir), FACTS))
    facts_df = union_all(
        fact_store.read(fact).selectExpr(
            f"'{fact.name}' AS fact_name",
            "month_key",
            "project_key",
            "date_key",
            f"{fact.key} AS key",
        )
        for fact in FACTS
    )
    return summarize(
        facts_df,
        ["fact_name", "month_key"],
        row_count="count(*)",
        project_count="count(DISTINCT project_key)",
        min_date_key="min(date_key)",
        max_date_key="max(date_key)",
        own_key_sum="sum(CAST(key AS decimal(28,0)))",
    )


def csv_table_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the eleven tables as CSV and count the rows altered by the round trip."""
    with temporary_stages():
        tables = build_star(Batch.from_parquet(spark, source_dir)).tables
        return _export_and_verify(spark, tables, output_dir)


def reject_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the four facts' rejected rows as CSV and verify the round trip."""
    batch = Batch.from_parquet(spark, source_dir)
    with temporary_stages():
        rejects = for_each(
            spark,
            FACTS,
            lambda f: materialize(batch.rejects(f.source).drop(ORDER_COLUMN)),
        )
        rejects_by_name = {fact.rejects_name: df for fact, df in rejects.items()}
        return _export_and_verify(spark, rejects_by_name, output_dir)


def _export_and_verify(
    spark: SparkSession, dfs: Mapping[str, DataFrame], output_dir: str | None
) -> DataFrame:
    """Export to CSV and verify counts and checksums, comparing row by row only on a mismatch."""
    export_dir = output_dir or create_scratch_dir(spark, "exports")

    def write_and_read_back(name: str) -> DataFrame:
        write_csv(dfs[name], f"{export_dir}/{name}")
        return read_csv(spark, f"{export_dir}/{name}", dfs[name].schema)

    def count_altered_rows(name: str) -> int:
        if expected[name] == actual[name]:
            return 0
        return (
            compare_versions({name: dfs[name]}, {name: csv_dfs[name]}, "name")
            .first()
            .rows_new
        )

    csv_dfs = for_each(spark, dfs, write_and_read_back)
    expected = compute_fingerprints(dfs)
    actual = compute_fingerprints(csv_dfs)
    return create_literal_df(
        spark,
        [
            (name, expected[name][0], actual[name][0], count_altered_rows(name))
            for name in dfs
        ],
        "export_name string, built_rows bigint, exported_rows bigint, altered_rows bigint",
    )
