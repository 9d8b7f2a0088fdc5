"""Tests for batch visibility and scan pruning when SQL clients query a snapshot warehouse."""

import re
from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from sitemart.concurrency import for_each
from sitemart.model.sources import COSTS, PROJECTS
from sitemart.reports.views import VIEWS
from sitemart.warehouse import catalog, targets
from sitemart.warehouse.load import LoadRun, roll_back
from sitemart.warehouse.rehearsal import SandboxWarehouse
from tests.comparison import plan
from tests.one_row_batch import Delivery


@pytest.fixture(scope="module")
def rehearsal(spark):
    """Publish two batches. The second gives the original project's surrogate key to a new one."""
    sandbox = SandboxWarehouse(spark)
    delivery = Delivery()
    for month in (2, 3, 4):
        delivery.add(COSTS, cost_id=f"K{month}", cost_date=f"2025-{month}-10")
    sandbox.publish_unchecked(delivery.batch(spark))
    sandbox.publish_unchecked(delivery.add(PROJECTS, project_id="P0").batch(spark))
    return sandbox


def get_visible_batches(warehouse):
    """Return the batch numbers read by a join of catalog tables, the six views and ``tables()``."""
    qualify = warehouse.schema.qualify
    join_sql = f"{qualify('fact_project_costs')} JOIN {qualify('dim_project')} USING (project_key)"
    relations = [join_sql, *(qualify(view.name) for view in VIEWS)]
    queries = [f"SELECT * FROM {relation}" for relation in relations]
    query_results = for_each(warehouse.spark, queries, warehouse.spark.sql)
    dfs = [*query_results.values(), *warehouse.tables().values()]
    files = [file for df in dfs for file in df.inputFiles()]
    return {int(re.search(r"/data/(\d+)-", file)[1]) for file in files}


def test_visible_batch_matches_run_status_after_any_catalog_failure(
    spark, rehearsal, monkeypatch
):
    """The reload reuses the second batch's files, so that only its catalog calls take time."""
    warehouse = rehearsal.warehouse
    statuses = []
    outcomes = set()
    second_snapshot = warehouse.store.at(2)
    original_sql = spark.sql
    monkeypatch.setattr(
        warehouse,
        "write_tables",
        lambda draft, *_: draft.folders.update(second_snapshot.folders),
    )
    monkeypatch.setattr(
        warehouse.runs,
        "_record_one",
        lambda _, new_status, **__: statuses.append(new_status),
    )
    run = LoadRun(spark, rehearsal.settings("unread"))
    run.star = SimpleNamespace(tables=second_snapshot.folders)
    run.prepare = lambda _: SimpleNamespace(input_rows=0, rejected_rows=0)

    def reload(should_fail, fail_after_execute=False):
        calls = []

        def failing_sql(statement):
            calls.append(statement)
            if not should_fail(calls):
                return (
                    None if statement.startswith("ANALYZE") else original_sql(statement)
                )
            if fail_after_execute:
                original_sql(statement)
            raise OSError("the catalog is away")

        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(spark, "sql", failing_sql)
            for module in (catalog, targets):
                patch.setattr(
                    module,
                    "for_each",
                    lambda _, items, action: list(map(action, items)),
                )
            run.load_into(warehouse)
        latest_is_live = (
            warehouse.store.latest().properties["batch_no"] == warehouse.live_batch()
        )
        return calls, (statuses.pop(), *get_visible_batches(warehouse), latest_is_live)

    warehouse.restore(1)
    for call_number in count(1):
        calls, outcome = reload(lambda calls: len(calls) == call_number)
        outcomes.add((calls[call_number - 1].split()[0], *outcome))
        if calls[call_number - 1].startswith("ANALYZE"):
            break
    assert outcomes == {
        ("CREATE", "FAILED", 1, True),
        ("ALTER", "FAILED", 1, True),
        ("DESCRIBE", "SUCCESS", 2, True),
        ("ANALYZE", "SUCCESS", 2, True),
    }

    warehouse.restore(1)
    _, lost_response_outcome = reload(
        lambda calls: calls[-1].startswith("ALTER VIEW"), fail_after_execute=True
    )
    assert lost_response_outcome == ("SUCCESS", 2, True) and statuses == []


def test_rollback_requires_published_batch(rehearsal):
    roll_back(rehearsal.warehouse, 1)
    with pytest.raises(ValueError, match="no such batch"):
        roll_back(rehearsal.warehouse)
    assert get_visible_batches(rehearsal.warehouse) == {1}


def test_date_range_prunes_partitions_and_other_filters_are_pushed_down(rehearsal):
    costs_df = rehearsal.warehouse.schema.read("fact_project_costs")
    (january_file,) = (
        Path(f.removeprefix("file:")) for f in costs_df.inputFiles() if "=202501" in f
    )
    original_bytes = january_file.read_bytes()
    filtered_df = costs_df.filter(
        "date_key BETWEEN 20250301 AND 20250430 AND material_key = 1"
    )
    try:
        january_file.write_bytes(b"made unreadable for the test")
        assert len(filtered_df.collect()) == 2
    finally:
        january_file.write_bytes(original_bytes)
    assert re.search(
        r"PartitionFilters: .*pruningexpression\(month_key#\d+ IN", plan(filtered_df)
    )
    assert re.search(r"PushedFilters: .*EqualTo\(material_key,1\)", plan(filtered_df))


def test_view_scans_only_required_tables_and_has_row_count_stats(
    spark, rehearsal, set_conf
):
    set_conf("spark.sql.cbo.planStats.enabled", True)
    rehearsal.warehouse.analyze()
    view = rehearsal.warehouse.schema.qualify("vw_budget_vs_actual")
    (plan_text,) = spark.sql(f"EXPLAIN COST SELECT * FROM {view}").first()
    scans = re.findall(r"Relation \S+_((?:dim|fact)_\w+)\[.*(rowCount)", plan_text)
    assert scans == [("fact_project_costs", "rowCount"), ("dim_project", "rowCount")]
