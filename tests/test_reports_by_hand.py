"""Tests for reports and audits on small synthetic inputs with hand-calculated expected values."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from sitemart.frames import create_literal_df
from sitemart.model.sources import (
    CONTRACTORS,
    COSTS,
    INCIDENTS,
    MATERIALS,
    PROGRESS,
    PROJECTS,
    USAGE,
    WORKERS,
)
from sitemart.quality import queries as quality
from sitemart.reports import queries as reports
from sitemart.sources.parquet import RUN_EVENT_SCHEMA
from sitemart.warehouse import runs
from tests.comparison import assert_rows_equal, to_sorted_tuples
from tests.one_row_batch import Delivery


def day(day_of_month):
    return date(2025, 1, day_of_month)


def noon_on_day(day_of_month):
    return datetime(2025, 1, day_of_month, 12, tzinfo=UTC)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, delivery, **options: to_sorted_tuples(
        job(spark, delivery.write(tmp_path), **options)
    )


@pytest.fixture
def history(spark):
    """Return a factory that builds run history from (run ID, status, day, extra columns) events."""

    def build_history(*events):
        columns = "source_rows", "rejected_rows", "error_message", "settings_json"
        rows = [
            (
                index,
                run_id,
                status,
                noon_on_day(day_of_month),
                *map(details.get, columns),
            )
            for index, (run_id, status, day_of_month, details) in enumerate(events)
        ]
        return runs.run_history(create_literal_df(spark, rows, RUN_EVENT_SCHEMA))

    return build_history


def test_earned_value_includes_costs_up_to_latest_report(run):
    delivery = (
        Delivery()
        .add(
            PROGRESS,
            report_date="2025-01-05",
            planned_progress_pct=20.0,
            actual_progress_pct=5.0,
        )
        .add(COSTS, cost_id="K2", cost_date="2025-01-05", actual_cost_myr=98_900.0)
        .add(COSTS, cost_id="K3", cost_date="2025-01-06")
    )
    expected = [("P1", day(5), 10**6, 200_000.0, 50_000.0, 100_000, 0.5, 0.25, 2e6)]
    assert_rows_equal(run(reports.earned_value, delivery), expected)


def test_scorecard_includes_inactive_contractors_with_tied_rank(run):
    delivery = (
        Delivery()
        .add(CONTRACTORS, contractor_id="C2")
        .add(CONTRACTORS, contractor_id="C3")
        .add(WORKERS, worker_id="W2")
        .add(COSTS, cost_id="K2", project_id="unknown", actual_cost_myr=1400.0)
        .add(INCIDENTS, incident_id="I2", lost_time_days=3, reportable=True)
    )
    inactive_values = ("Builder", 90, 0, 0, 0, 0, None, 2, 0, 0, 0)
    assert run(reports.contractor_scorecard, delivery) == [
        ("C1", "Builder", 90, 2, 2, 2000, 2500, 0.25, 1, 2, 1, 3),
        ("C2", *inactive_values),
        ("C3", *inactive_values),
    ]


def test_cost_uses_project_status_as_of_end_of_utc_day(run):
    delivery = Delivery().add(PROJECTS, received_at=noon_on_day(5), status="Paused")
    delivery.add(PROJECTS, received_at=noon_on_day(5), status="Done")
    for day_of_month in (3, 4, 5):
        delivery.add(
            COSTS, cost_id=f"K{day_of_month}", cost_date=f"2025-01-0{day_of_month}"
        )
    assert_rows_equal(
        run(reports.cost_by_status_as_of, delivery),
        [
            ("P1", False, None, 1, day(2), day(2), 1100),
            ("P1", True, "Active", 2, day(3), day(4), 2200),
            ("P1", True, "Done", 1, day(5), day(5), 1100),
        ],
    )


def test_price_variance_uses_valid_purchases_and_latest_catalog_price(run):
    delivery = (
        Delivery()
        .add(MATERIALS, unit_cost_myr=350.0)
        .add(COSTS, cost_id="K2", quantity=0.5, actual_cost_myr=200.0)
        .add(COSTS, cost_id="no quantity", quantity=0.0)
        .add(COSTS, cost_id="other category", cost_category="material")
    )
    expected = (
        "M1",
        day(1),
        "Supplier",
        350,
        Decimal("3.5"),
        1300,
        Decimal("371.43"),
        -75,
    )
    assert run(reports.material_price_variance, delivery) == [expected]


def test_executive_overview_joins_facts_without_fan_out(run):
    delivery = (
        Delivery()
        .add(PROJECTS, project_id="P2")
        .add(
            PROGRESS,
            report_date="2025-01-03",
            planned_progress_pct=12.0,
            actual_progress_pct=7.0,
        )
        .add(COSTS, cost_id="K2")
        .add(USAGE, usage_id="U2", operating_hours=2.5)
        .add(INCIDENTS, incident_id="I2", reportable=True)
    )
    project_attrs = ("Depot", "Active", 10**6)
    assert run(reports.executive_overview, delivery) == [
        (
            "P1",
            *project_attrs,
            12,
            8,
            "Medium",
            2200,
            -200,
            Decimal("0.22"),
            Decimal("52.5"),
            1,
        ),
        ("P2", *project_attrs, *[None] * 7, 0),
    ]


def test_cost_with_mistyped_year_counts_toward_spend_but_not_burn_rate(run):
    delivery = Delivery().change(PROJECTS, budget_myr=2201.0)
    delivery.add(COSTS, cost_id="K2", cost_date="2205-01-02", actual_cost_myr=1.0)
    assert run(reports.budget_runway, delivery) == [
        ("P1", day(2), 1100, 1100.0, 1.0, True)
    ]


def test_reports_with_unparseable_dates_are_not_counted_as_duplicates(run):
    delivery = Delivery().add(PROGRESS, report_date="2025-1-2")
    delivery.add(PROGRESS, report_date="TBC").add(PROGRESS, report_date=None)
    assert run(quality.repeated_reports_by_project, delivery) == [("P1", 1)]


def test_quarantine_case_stays_open_until_next_valid_version(run):
    delivery = Delivery()
    for day_of_month, amount in ((4, -1.0), (5, -2.0), (7, 5.0), (8, -3.0)):
        delivery.add(
            COSTS, received_at=noon_on_day(day_of_month), actual_cost_myr=amount
        )
    delivery.add(COSTS, cost_id="K2", received_at=noon_on_day(9))
    assert run(quality.quarantine_resolution, delivery) == [
        ("project_costs", 1, "P1", noon_on_day(4), 2, True, noon_on_day(7), 3.0),
        ("project_costs", 4, "P1", noon_on_day(8), 1, True, None, 1.0),
    ]


def test_saved_quality_report_matches_returned_report(run, tmp_path):
    delivery = Delivery().change(COSTS, actual_cost_myr=-1.0)
    report_dir = tmp_path / "report"
    ((*summary, checks),) = run(
        quality.quality_report_json, delivery, output_dir=str(report_dir)
    )
    saved_report = json.loads((report_dir / "report.json").read_text())
    assert summary == ["not_loaded", 10, 9, 1, Decimal("0.1"), False]
    assert (
        json.loads(checks) == saved_report["checks"]
        and len(saved_report["run_id"]) == 36
    )
    assert [check["failed_rows"] for check in saved_report["checks"]] == [
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_run_history_uses_first_start_and_last_end_event(history):
    history_df = history(
        ("twice", "FAILED", 5, {"error_message": "x" * 2_001}),
        ("twice", "SUCCESS", 4, {"source_rows": 3, "rejected_rows": 1}),
        ("twice", "RUNNING", 2, {}),
        ("twice", "RUNNING", 1, {}),
        ("never opened", "SUCCESS", 1, {}),
        ("open", "RUNNING", 3, {}),
    )
    assert to_sorted_tuples(history_df.drop("config_snapshot")) == [
        ("open", "RUNNING", noon_on_day(3), *[None] * 6),
        (
            "twice",
            "FAILED",
            noon_on_day(1),
            noon_on_day(5),
            3,
            2,
            1,
            Decimal("0.333333"),
            "x" * 2_000,
        ),
    ]


def test_errors_differing_in_later_line_or_number_are_grouped_separately(history):
    errors = [
        "failed\ndisk 1 full",
        "failed\ndisk 1 full",
        "failed\ndisk 2 full",
        "failed\nlocked",
    ]
    events = [
        (f"run {index}", status, 1, {"error_message": error})
        for index, error in enumerate(errors)
        for status in ("RUNNING", "FAILED")
    ]
    causes_df = runs.failure_causes(history(*events)).select("cause", "failed_runs")
    assert to_sorted_tuples(causes_df) == [
        (errors[1], 2),
        (errors[2], 1),
        (errors[3], 1),
    ]


@pytest.mark.parametrize(
    ("tail", "size"), [("", 5), (', "end"', None), (', "end"] and', None)]
)
def test_settings_json_with_trailing_content_is_ignored(history, tail, size):
    history_df = history(
        ("run", "RUNNING", 1, {"settings_json": '{"batch_size":5}' + tail})
    )
    assert runs.run_settings(history_df).first().batch_size == size
