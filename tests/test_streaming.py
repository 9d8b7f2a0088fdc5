"""Tests for streaming jobs across micro-batches: corrections, restarts and batch replays."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from sitemart.model.sources import COSTS, INCIDENTS, PROGRESS, PROJECTS, SITES
from sitemart.streaming.jobs import BudgetTracker, DelayRiskTracker, IncidentAlerts
from tests.awkward_data import write_source
from tests.comparison import to_sorted_tuples
from tests.one_row_batch import Delivery, row


@pytest.fixture
def masters(spark):
    return Delivery().add(PROJECTS, project_id="P2").batch(spark)


@pytest.fixture
def feed(tmp_path):
    """Write rows as one input file, run the job on all available data, and return its result."""

    def write_and_process(job, *rows):
        (source,) = job.sources
        if rows:
            input_dir = tmp_path / "feed" / source.name / f"file-{rows[0]['src_order']}"
            input_dir.mkdir(parents=True)
            write_source(input_dir, source, list(rows))
        job.start(str(tmp_path / "feed"), max_files_per_batch=1).awaitTermination()
        return job.result()

    return write_and_process


def crash_after_commit(job_class):
    """Return a job subclass that fails after its own commit, before Spark checkpoints the batch."""

    class CrashingJob(job_class):
        def commit_batch(self, batch, batch_id):
            super().commit_batch(batch, batch_id)
            raise OSError("lost the cluster")

    return CrashingJob


def test_batch_replay_is_idempotent_and_corrections_retract_prior_costs(
    spark, masters, feed, tmp_path
):
    job_args = spark, str(tmp_path / "store"), masters.loaded(PROJECTS)
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        null_cost_row = row(COSTS, 2, cost_id="K2", actual_cost_myr=None)
        feed(crash_after_commit(BudgetTracker)(*job_args), row(COSTS, 1), null_cost_row)

    def run_tracker(*rows):
        totals_df = feed(BudgetTracker(*job_args), *rows)
        return to_sorted_tuples(
            totals_df.select("project_id", "planned_cost_myr", "actual_cost_myr")
        )

    assert run_tracker() == [("P1", 2000, 1100)]
    assert run_tracker(row(COSTS, 3, project_id="P2")) == [
        ("P1", 1000, None),
        ("P2", 1000, 1100),
    ]
    assert run_tracker(row(COSTS, 4, cost_id="K2", cost_date="never")) == [
        ("P2", 1000, 1100)
    ]


def test_delay_risk_falls_back_to_previous_report_after_retraction(
    spark, masters, feed, tmp_path
):
    job = DelayRiskTracker(spark, str(tmp_path / "store"), masters.loaded(PROJECTS))

    def run_tracker(*rows):
        return to_sorted_tuples(
            feed(job, *rows).select("assessment_date", "delay_hours", "delay_risk")
        )

    behind_schedule = {"report_date": "2025-01-05", "planned_progress_pct": 30.0}
    assert run_tracker(row(PROGRESS, 1), row(PROGRESS, 2, **behind_schedule)) == [
        (date(2025, 1, 5), 2, "High")
    ]
    assert run_tracker(row(PROGRESS, 9, **behind_schedule, workers_on_site=-1)) == [
        (date(2025, 1, 2), 1, "Low")
    ]
    assert (
        run_tracker(
            row(PROGRESS, 3, **behind_schedule),
            row(PROGRESS, 4, actual_progress_pct=None),
        )
        == []
    )


def test_incident_alerts_exactly_once_across_replays_and_updates(
    spark, masters, feed, tmp_path
):
    job_args = spark, str(tmp_path / "store"), masters.loaded(SITES)
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        non_reportable_row = row(INCIDENTS, 2, incident_id="I2")
        feed(
            crash_after_commit(IncidentAlerts)(*job_args),
            row(INCIDENTS, 1, reportable=True),
            non_reportable_row,
        )

    job = IncidentAlerts(*job_args)
    assert feed(job, row(INCIDENTS, 3, reportable=False)).first().withdrawn
    reactivated_df = feed(job, row(INCIDENTS, 4, reportable=True, severity="Major"))
    assert to_sorted_tuples(reactivated_df.select("city", "severity", "withdrawn")) == [
        ("Town", "Major", False)
    ]
    assert to_sorted_tuples(job.alert_log().select("incident_id", "severity")) == [
        ("I1", "Near Miss")
    ]
