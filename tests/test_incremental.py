"""Test incremental loads: corrections, retractions, replays, crash recovery and compaction."""

from datetime import UTC, date, datetime, timedelta

import pytest

from sitemart.incremental.jobs import (
    CostMergeJob,
    MonthlyCostTotalsJob,
    ProjectHistoryJob,
    WorkerDimensionJob,
)
from sitemart.incremental.star import IncrementalStarJob
from sitemart.model.sources import COSTS, PROJECTS, WORKERS
from sitemart.model.star import DIM_WORKER, FACT_COSTS
from sitemart.plans.batch import Batch
from sitemart.storage.snapshots import Snapshot
from tests.comparison import assert_rows_equal, to_sorted_tuples
from tests.one_row_batch import Delivery, make_source_df, row


def month(number):
    return datetime(2025, number, 1, tzinfo=UTC)


def make_batch(spark, source, rows):
    return Batch.from_frames(spark, {source: make_source_df(spark, source, rows)})


@pytest.fixture
def costs(spark):
    """Return a batch where K1 is retracted before a stale row arrives and K2 changes month."""
    rows = [
        row(COSTS, 1, received_at=month(1)),
        row(COSTS, 2, received_at=month(1), cost_id="K2"),
        row(COSTS, 5, received_at=month(2), actual_cost_myr=-1.0),
        row(COSTS, 3, received_at=month(3)),
        row(COSTS, 6, received_at=month(3), cost_id="K2", cost_date="2025-02-03"),
    ]
    return make_batch(spark, COSTS, rows)


def collect_current_costs(job):
    return to_sorted_tuples(
        job.current_costs().select("cost_id", "src_order", "increment_no")
    )


def test_retraction_persists_after_late_rows_replay_and_compaction(
    spark, costs, tmp_path
):
    job = CostMergeJob(spark, str(tmp_path))
    job.advance(costs, month(2))
    assert collect_current_costs(job) == [("K1", 1, 1), ("K2", 2, 1)]
    job.advance(costs, month(3))
    assert collect_current_costs(job) == [("K2", 2, 1)]
    job.advance(costs)
    compacted = job.compact(max_folders=1)
    job.replay(costs, 1)
    replayed = job.replay(costs, 2)

    assert collect_current_costs(job) == [("K2", 6, 3)]
    assert replayed.paths(COSTS.name) == compacted.paths(COSTS.name)
    assert compacted.read(COSTS.name).count() == 2
    quarantined_df = job.quarantined().select(
        "src_order", "actual_cost_myr", "reject_reason"
    )
    assert to_sorted_tuples(quarantined_df) == [
        (5, -1, "invalid_date_or_negative_cost")
    ]
    assert job.advance(costs, month(1)).properties == replayed.properties
    with pytest.raises(ValueError, match="no increment 4"):
        job.replay(costs, 4)


def test_merges_late_rows_at_watermark_or_within_lookback(spark, tmp_path):
    job = CostMergeJob(spark, str(tmp_path))
    rows = [row(COSTS, 1, received_at=month(2))]
    job.advance(make_batch(spark, COSTS, rows))
    rows.append(row(COSTS, 2, received_at=month(2), cost_id="tied"))
    rows.append(
        row(COSTS, 3, received_at=month(2) - timedelta(hours=1), cost_id="slow")
    )
    job.advance(make_batch(spark, COSTS, rows))
    assert collect_current_costs(job) == [("K1", 1, 1), ("tied", 2, 1)]
    job.advance(make_batch(spark, COSTS, rows), look_back=timedelta(hours=1))
    assert len(collect_current_costs(job)) == 3


def test_late_correction_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    rows = [row(COSTS, n, cost_id=f"K{n}", project_id=f"P{n}") for n in range(99)]
    late_row = rows[7] | {
        "src_order": 99,
        "received_at": month(9),
        "actual_cost_myr": 1.0,
    }
    batch = make_batch(spark, COSTS, [*rows, late_row])
    job = MonthlyCostTotalsJob(spark, str(tmp_path), 5)
    before = job.advance(batch, month(2))
    original_read = Snapshot._read
    read_paths = set()

    def spy_read(snapshot, table, paths):
        read_paths.update(paths)
        return original_read(snapshot, table, paths)

    monkeypatch.setattr(Snapshot, "_read", spy_read)
    after = job.advance(batch)

    for table in job.tables:
        old_paths, new_paths = (
            set(snapshot.paths(table.name)) for snapshot in (before, after)
        )
        assert (
            len(old_paths),
            len(old_paths & read_paths),
            len(new_paths - old_paths),
        ) == (5, 1, 1)
    assert (
        set(job.store.unreferenced_folders(1)) & old_paths
        == old_paths - new_paths
        != set()
    )
    restated = to_sorted_tuples(job.restatement(before, after))
    assert restated == [("P7", date(2025, 1, 1), "changed", 1, 1, 1100, 1)]


def test_failed_increment_is_not_committed_and_can_be_retried(spark, costs, tmp_path):
    class FailingMergeJob(CostMergeJob):
        def merge(self, draft, arrivals):
            super().merge(draft, arrivals)
            raise OSError("lost the cluster")

    with pytest.raises(OSError, match="lost the cluster"):
        FailingMergeJob(spark, str(tmp_path)).advance(costs, month(2))
    job = CostMergeJob(spark, str(tmp_path))
    assert collect_current_costs(job) == []
    job.advance(costs, month(2))
    assert collect_current_costs(job) == [("K1", 1, 1), ("K2", 2, 1)]


def test_date_correction_moves_cost_between_monthly_totals(spark, costs, tmp_path):
    job = MonthlyCostTotalsJob(spark, str(tmp_path))
    changes_df = job.restatement(job.advance(costs, month(2)), job.advance(costs))
    assert to_sorted_tuples(changes_df) == [
        ("P1", date(2025, 1, 1), "removed", 2, 0, 2200, 0),
        ("P1", date(2025, 2, 1), "added", 0, 1, 0, 1100),
    ]


def test_worker_surrogate_key_is_stable_across_updates_and_replays(spark, tmp_path):
    rows = [
        row(WORKERS, 1, received_at=month(1), worker_id=None),
        row(WORKERS, 2, received_at=month(1), worker_id="W5"),
        row(WORKERS, 3, received_at=month(2), worker_id="W1"),
        row(WORKERS, 4, received_at=month(2), worker_id="W5", trade=None),
    ]
    batch = make_batch(spark, WORKERS, rows)
    job = WorkerDimensionJob(spark, str(tmp_path))
    job.advance(batch, month(2))
    job.advance(batch)
    job.replay(batch, 1)
    columns = "worker_key", "worker_id", "trade", "first_increment", "current_increment"
    assert_rows_equal(
        job.current_workers().select(*columns).collect(),
        [
            (1, "W5", "General Worker", 1, 2),
            (2, None, "Welder", 1, 1),
            (3, "W1", "Welder", 2, 2),
        ],
    )


def test_surrogate_key_overflow_raises_without_ansi_mode(spark, tmp_path, set_conf):
    set_conf("spark.sql.ansi.enabled", False)
    job = WorkerDimensionJob(spark, str(tmp_path))
    job.store.draft().commit(last_keys={DIM_WORKER.name: 2**31 - 1})
    with pytest.raises(OverflowError, match="worker_key"):
        job.advance(make_batch(spark, WORKERS, [row(WORKERS)]))


def test_later_row_with_same_timestamp_replaces_scd2_version(spark, tmp_path):
    rows = [row(PROJECTS, 1), row(PROJECTS, 2, received_at=month(2), status="Paused")]
    job = ProjectHistoryJob(spark, str(tmp_path))
    job.advance(make_batch(spark, PROJECTS, rows))
    rows += [row(PROJECTS, n, received_at=month(n - 1), status="Done") for n in (3, 4)]
    job.advance(make_batch(spark, PROJECTS, rows))
    versions_df = job.history().select(
        "status", "valid_to", "opened_increment", "closed_increment"
    )
    assert to_sorted_tuples(versions_df) == [
        ("Active", month(2), 1, 2),
        ("Done", None, 2, None),
    ]


def test_late_arriving_dimension_resolves_fact_key_and_updates_views(spark, tmp_path):
    delivery = Delivery().change(PROJECTS, received_at=month(3))
    batch = delivery.add(COSTS, cost_id="K2", cost_date="never").batch(spark)
    job = IncrementalStarJob(spark, str(tmp_path), partitions=2)
    job.advance(batch, month(2))
    tables_before = job.current()
    job.advance(batch)
    tables_after = job.current()
    assert tables_before["fact_project_costs"].first()[:2] == (1, None)
    assert tables_after["fact_project_costs"].first()[:2] == (1, 1)
    assert tables_before["vw_budget_vs_actual"].isEmpty()
    assert tables_after["vw_budget_vs_actual"].first().actual_cost_myr == 1100
    assert job.quarantined(FACT_COSTS).first().cost_id == "K2"
