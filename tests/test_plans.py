"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from pathlib import Path

import pytest

from sitemart.entry_points import discover_entry_points
from sitemart.model.sources import COSTS
from sitemart.operators.dedup import get_latest_per_key
from sitemart.operators.joins import left_join_lookup
from sitemart.plans.batch import Batch
from sitemart.quality import gate
from sitemart.quality.queries import gate_decisions
from sitemart.reports.queries import top_cost_overruns, vw_budget_vs_actual
from sitemart.sources.queries import csv_cost_records
from sitemart.warehouse.queries import MID_YEAR_CLOSE
from tests.comparison import plan

JOBS = discover_entry_points("reports", "plans")
AUDITS = {
    name: job
    for name, job in discover_entry_points("quality").items()
    if name.startswith("audit_")
}

UNSCALABLE_OPERATORS = (
    "Python",
    "InPandas",
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
)


def count_scans(plans, table):
    return len(re.findall(rf"Location: .*/{table}\.parquet", "".join(plans)))


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("name", JOBS | AUDITS)
def test_plan_has_no_unscalable_operators_or_broadcasts(
    spark, tiny_dir, staged_plans, name
):
    plan_text = plan((JOBS | AUDITS)[name](spark, tiny_dir)) + "".join(staged_plans)
    assert [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "Broadcast")
        if operator in plan_text
    ] == []


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, staged_plans):
    plan_text = plan(top_cost_overruns(spark, awkward_dir)) + "".join(staged_plans)
    assert set(re.findall(r"row_number\(\), (\d+), Partial", plan_text)) == {"1", "10"}


@pytest.mark.parametrize(
    ("name", "table", "count"),
    [
        ("top_cost_overruns", "project_costs", 1),
        ("equipment_double_booking", "equipment_usage", 1),
        ("delay_exposure_hops", "equipment_usage", 1),
        ("audit_value_ranges", "project_costs", 2),
    ],
)
def test_plan_has_no_redundant_source_scans(
    spark, awkward_dir, staged_plans, name, table, count
):
    result = (JOBS | AUDITS)[name](spark, awkward_dir)
    assert count_scans([*staged_plans, plan(result)], table) == count


def test_quality_gate_evaluates_all_threshold_sets_in_one_pass(
    spark, awkward_dir, monkeypatch
):
    calls, original_tally = [], gate.tally
    monkeypatch.setattr(
        gate, "tally", lambda *args: calls.append(args) or original_tally(*args)
    )
    assert gate_decisions(spark, awkward_dir).count() == 2 and len(calls) == 4


def test_csv_cost_records_restores_only_cost_files(spark, tiny_dir):
    files = csv_cost_records(spark, tiny_dir).inputFiles()
    restored_path = next(
        Path(file.removeprefix("file:")) for file in files if "file_no=" in file
    )
    partitions = {
        directory.name for directory in restored_path.parents[3].glob("*/source_name=*")
    }
    assert partitions == {"source_name=project_costs"}


def test_view_prunes_unused_columns(spark, tiny_dir):
    schemas = " ".join(
        re.findall(r"ReadSchema: .*", plan(vw_budget_vs_actual(spark, tiny_dir)))
    )
    assert "actual_cost_myr" in schemas
    assert not re.search("material_id|cost_category|received_at|client_name", schemas)


def test_cutoff_filter_is_pushed_down(spark, tiny_dir):
    costs_df = (
        Batch.from_parquet(spark, tiny_dir).landed_before(MID_YEAR_CLOSE).kept(COSTS)
    )
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan(costs_df))


@pytest.mark.usefixtures("many_tasks")
def test_lookup_too_large_to_broadcast_uses_skew_join(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS member"
    )
    versions_df = spark.range(3_000).selectExpr(
        "nullif(id % 1001, 1000) AS member", "id AS version"
    )
    joined_df = left_join_lookup(
        facts_df,
        get_latest_per_key(versions_df, ["member"], "version"),
        "member",
        "version",
    )
    result = joined_df.toArrow()
    assert (result.num_rows, result["version"].null_count) == (90_000, 0)
    assert "skew=true" in plan(joined_df)
