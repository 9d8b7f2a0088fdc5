"""Star schema, view and quality gate tests on one-row batch variants with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from sitemart.errors import ConstraintError, ForeignKeyError, QualityGateError
from sitemart.model.sources import (
    COSTS,
    INCIDENTS,
    MATERIALS,
    PROGRESS,
    PROJECTS,
    SITES,
    USAGE,
)
from sitemart.model.spec import Table
from sitemart.model.star import DIM_PROJECT, FACT_COSTS
from sitemart.plans.star import (
    StagedStar,
    build_calendar,
    build_dimension,
    build_facts,
    build_star,
    count_rows_by_date,
)
from sitemart.quality.gate import QualitySettings, evaluate_batch
from sitemart.quality.inspection import validate_star
from sitemart.quality.references import audit_stored_keys
from sitemart.reports import views
from tests.comparison import to_sorted_tuples
from tests.one_row_batch import Delivery

DAY = date(2025, 1, 2)


@pytest.fixture(scope="module")
def star(spark):
    return build_star(Delivery().batch(spark))


def get_failed_checks(gate_result):
    return {
        check.name: check.failed_rows
        for check in gate_result.checks
        if not check.passed
    }


@pytest.mark.parametrize(
    ("table", "row"),
    [
        ("dim_date", (20250102, DAY, 2, 1, "January", 1, 2025, 1, "Thursday", False)),
        (
            "fact_project_progress",
            (1, 1, 20250102, 10, 8, -2, Decimal("0.08"), 100, 50, "Sunny", 1),
        ),
        ("fact_project_costs", (1, 1, 20250102, 1, 1, "Material", 1000, 1100, -100, 3)),
        ("fact_equipment_usage", (1, 1, 1, 20250102, 8, 2, 10, 80, 60, 0)),
        (
            "fact_safety_incidents",
            (1, 1, 1, 1, 1, 20250102, "Slip", "Near Miss", 0, 0, False),
        ),
    ],
)
def test_valid_batch_produces_expected_tables(star, table, row):
    assert to_sorted_tuples(star.tables[table]) == [row]


@pytest.mark.parametrize(
    ("view", "row"),
    [
        (views.PROGRESS_SUMMARY, ("P1", "Depot", "Rail", DAY, 10, 8, -2, 1, 50)),
        (
            views.BUDGET_VS_ACTUAL,
            ("P1", "Depot", 10**6, 1000, 1100, -100, Decimal("0.11")),
        ),
        (
            views.EQUIPMENT_UTILIZATION,
            ("Depot", "E1", "Digger", "Excavator", 80, 8, 2, 60, 0),
        ),
        (
            views.MATERIAL_CONSUMPTION,
            ("Depot", "M1", "Mix", "Concrete", "m3", 3, 1100, Decimal("366.67")),
        ),
        (views.SAFETY_SUMMARY, ("Depot", "Near Miss", 1, 0, 0, 0)),
        (views.DELAY_RISK, ("P1", "Depot", DAY, 8, -2, 1, "Low")),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_valid_batch_produces_expected_views(spark, view, row):
    assert to_sorted_tuples(view.over_batch(Delivery().batch(spark))) == [row]


def test_valid_batch_passes_all_checks(star):
    validation = validate_star(star, QualitySettings())
    validation.require_resolved_keys()
    gate_result = validation.verdict
    assert (
        gate_result.input_rows,
        gate_result.rejected_rows,
        len(gate_result.checks),
    ) == (10, 0, 6)
    gate_result.enforce()
    validation.enforce_load_rules()


@pytest.mark.parametrize(
    ("source", "changes"),
    [
        (PROGRESS, {"actual_progress_pct": 101.0}),
        (PROGRESS, {"actual_progress_pct": None, "report_date": "2025-1-2"}),
        (COSTS, {"actual_cost_myr": -1.0}),
        (USAGE, {"operating_hours": 25.0}),
        (USAGE, {"operating_hours": float("nan")}),
        (INCIDENTS, {"incident_date": "soon"}),
    ],
)
def test_invalid_correction_supersedes_valid_row(spark, source, changes):
    batch = Delivery().add(source, **changes).batch(spark)
    assert batch.kept(source).isEmpty()
    assert to_sorted_tuples(
        batch.rejects(source).select("src_order", "reject_reason")
    ) == [(1, source.quarantine.reason)]


def test_unparseable_dates_deduplicate_to_one_reject_per_project(spark):
    delivery = (
        Delivery().add(PROGRESS, report_date="TBC").add(PROGRESS, report_date=None)
    )
    batch = delivery.batch(spark)
    assert (batch.kept(PROGRESS).count(), batch.rejects(PROGRESS).count()) == (1, 1)


def test_date_dimension_includes_dates_of_rejected_rows(spark):
    batch = (
        Delivery().add(COSTS, cost_date="2025-12-29", actual_cost_myr=-1.0).batch(spark)
    )
    calendar_df = build_calendar(count_rows_by_date(batch, [COSTS])).select(
        "date_key", "year", "week_of_year"
    )
    assert to_sorted_tuples(calendar_df) == [(20250102, 2025, 1), (20251229, 2025, 1)]


def test_surrogate_keys_follow_natural_key_code_point_order(spark):
    delivery = Delivery()
    for project_id in (None, "\U0001f3d7", "P2", "Ａ", "P10"):
        delivery.add(PROJECTS, project_id=project_id)
    dim_rows = (
        build_dimension(delivery.batch(spark), DIM_PROJECT)
        .orderBy("project_key")
        .collect()
    )
    assert [row.project_id for row in dim_rows] == [
        "P1",
        "P10",
        "P2",
        "Ａ",
        "\U0001f3d7",
        None,
    ]


def test_surrogate_key_overflow_raises_even_without_ansi_mode(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.ansi.enabled", False)
    monkeypatch.setattr(Table, "max_key", 1)
    with pytest.raises(OverflowError, match="project_key"):
        build_dimension(
            Delivery().add(PROJECTS, project_id="P2").batch(spark), DIM_PROJECT
        )


def test_unknown_material_counts_toward_budget_but_not_consumption(spark):
    batch = Delivery().change(COSTS, material_id="M9").batch(spark)
    assert build_facts(batch, [FACT_COSTS])[FACT_COSTS].first().material_key is None
    assert views.BUDGET_VS_ACTUAL.over_batch(batch).first().actual_cost_myr == 1100
    assert views.MATERIAL_CONSUMPTION.over_batch(batch).isEmpty()


def test_summary_uses_max_progress_and_delay_risk_uses_latest(spark):
    batch = (
        Delivery()
        .add(PROGRESS, report_date="2025-01-03", actual_progress_pct=7.0)
        .batch(spark)
    )
    assert views.PROGRESS_SUMMARY.over_batch(batch).first().actual_progress_pct == 8
    assert views.DELAY_RISK.over_batch(batch).first().actual_progress_pct == 7


def test_projects_with_null_names_merge_only_in_views_grouped_by_name(spark):
    delivery = Delivery().change(PROJECTS, project_name=None)
    delivery.add(PROJECTS, project_id="P2", project_name=None)
    delivery.add(COSTS, cost_id="K2", project_id="P2")
    batch = delivery.batch(spark)
    consumption_df = views.MATERIAL_CONSUMPTION.over_batch(batch).select(
        "project_name", "quantity_consumed"
    )
    assert to_sorted_tuples(consumption_df) == [("Unknown Project", 6)]
    assert views.BUDGET_VS_ACTUAL.over_batch(batch).count() == 2


def test_division_by_zero_returns_null(spark):
    batch = (
        Delivery()
        .change(PROJECTS, budget_myr=0.0)
        .change(COSTS, quantity=0.0)
        .batch(spark)
    )
    assert views.BUDGET_VS_ACTUAL.over_batch(batch).first().budget_consumed_pct is None
    assert (
        views.MATERIAL_CONSUMPTION.over_batch(batch).first().realized_unit_cost_myr
        is None
    )


def test_reject_ratio_equal_to_threshold_fails(spark):
    delivery = Delivery().change(PROGRESS, actual_progress_pct=120.0)
    for _ in range(10):
        delivery.add(SITES)
    (gate_result,) = evaluate_batch(
        delivery.batch(spark), QualitySettings(reject_threshold=0.05)
    )
    assert (gate_result.input_rows, get_failed_checks(gate_result)) == (
        20,
        {"reject_ratio_below_threshold": 1},
    )


def test_gate_range_checks_fail_without_rejecting_rows(star):
    gate_result = validate_star(
        star, QualitySettings(0, progress_max=5, equipment_hours_min=9)
    ).verdict
    assert gate_result.rejected_rows == 0
    assert get_failed_checks(gate_result) == {
        "progress_in_range": 2,
        "equipment_hours_in_range": 1,
        "reject_ratio_below_threshold": 0,
    }
    with pytest.raises(
        QualityGateError, match=", ".join(get_failed_checks(gate_result))
    ):
        gate_result.enforce()


def test_validation_detects_star_corrupted_after_build(star):
    duplicated_df = star.staged[PROGRESS].unionAll(star.staged[PROGRESS])
    negative_df = star.staged[COSTS].replace(1100.0, -1.0)
    corrupted_star = StagedStar(
        {**star.staged, PROGRESS: duplicated_df, COSTS: negative_df}, star.census
    )
    validation = validate_star(corrupted_star, QualitySettings())
    assert get_failed_checks(validation.verdict) == {
        "unique_project_date": 1,
        "costs_non_negative": 1,
    }
    assert validation.violations == {
        "fact_project_progress repeats or lacks (progress_key)": 1,
        "project_costs.actual_cost_myr is out of range": 1,
    }


def test_audit_counts_orphaned_foreign_keys(star):
    tables = {
        **star.tables,
        "dim_site": star.tables["dim_site"].replace(1, 2, "site_key"),
    }
    violations_df = audit_stored_keys(tables).filter(
        "violations > 0 OR unused_members > 0"
    )
    assert to_sorted_tuples(violations_df) == [
        ("fact_safety_incidents", "site_key", 1, 0, 1, 1)
    ]


@pytest.mark.parametrize(
    ("usage", "fact"),
    [({"equipment_id": "e1"}, "fact_equipment_usage"), ({}, "fact_safety_incidents")],
)
def test_foreign_key_error_names_first_fact_with_unresolved_key(spark, usage, fact):
    delivery = (
        Delivery().change(COSTS, material_id="M9").change(INCIDENTS, worker_id=None)
    )
    star = build_star(delivery.change(USAGE, **usage).batch(spark))
    with pytest.raises(ForeignKeyError, match=fact):
        validate_star(star, QualitySettings()).require_resolved_keys()


def test_load_constraints_catch_violations_that_pass_quarantine_and_gate(spark):
    delivery = (
        Delivery()
        .change(PROJECTS, status="x" * 31, budget_myr=-0.004)
        .change(MATERIALS, material_id=None)
        .change(PROGRESS, delay_hours=-1.0, work_completed_qty=1e12)
        .change(COSTS, actual_cost_myr=None, material_id=None)
        .add(USAGE, usage_id="U2", idle_hours=25.0)
    )
    star = build_star(delivery.batch(spark))
    assert star.tables["fact_project_costs"].first().material_key == 1
    validation = validate_star(star, QualitySettings())
    assert validation.verdict.passed
    with pytest.raises(ConstraintError) as exc_info:
        validation.enforce_load_rules()
    assert [
        violation.removesuffix(" in 1 rows") for violation in exc_info.value.violations
    ] == [
        "daily_progress.delay_hours is out of range",
        "daily_progress.work_completed_qty does not fit its type",
        "equipment_usage repeats its unique key",
        "equipment_usage.idle_hours is out of range",
        "materials.material_id is missing",
        "project_costs.actual_cost_myr is missing",
        "projects.status does not fit its type",
    ]
