"""Test approximate aggregates and ML models for error bounds, holdout accuracy and leakage."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from sitemart.learning.queries import (
    TRAINING_CUTOFF,
    cost_overrun_model,
    equipment_usage_segments,
    reportable_incident_model,
)
from sitemart.model.sources import COSTS, INCIDENTS, USAGE
from sitemart.reports.queries import approx_active_equipment, approx_cost_quantiles
from tests.comparison import assert_rows_equal, run_reference_query, to_sorted_tuples
from tests.one_row_batch import Delivery

CUTOFF_DATE = TRAINING_CUTOFF.isoformat()


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for cost in run_reference_query(folder, "loaded_costs").to_pylist():
        if cost["actual_cost_myr"] is not None:
            groups[cost["cost_category"], cost["cost_date"].year].append(
                cost["actual_cost_myr"]
            )
    actual = approx_cost_quantiles(spark, folder).collect()
    assert {row[:2]: row.cost_rows for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        values = sorted(groups[row[:2]])
        tolerance = 0.001 * row.cost_rows + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            first = bisect_left(values, value) + 1
            last = bisect_right(values, value)
            assert (
                first <= last
                and first - tolerance <= quantile * len(values) <= last + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, folder):
    periods = defaultdict(list)
    for usage in run_reference_query(folder, "loaded_usage").to_pylist():
        if usage["operating_hours"] > 0:
            month = usage["usage_date"].replace(day=1)
            quarter = month.replace(month=(month.month - 1) // 3 * 3 + 1)
            for period in ("month", month), ("quarter", quarter), ("total", None):
                periods[period].append(usage)
    actual = approx_active_equipment(spark, folder).collect()
    assert {row[:2]: row.usage_rows for row in actual} == {
        k: len(v) for k, v in periods.items()
    }
    for row in actual:
        for column, estimate in zip(
            ("equipment_id", "project_id"), row[3:], strict=True
        ):
            exact_count = len({usage[column] for usage in periods[row[:2]]} - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_cost_model_beats_planned_cost_baseline_on_holdout(spark, small_dir):
    errors_df = cost_overrun_model(spark, small_dir).selectExpr(
        "count(*) AS entries",
        "avg(abs(actual_cost_myr - predicted_cost_myr)) AS model",
        "double(avg(abs(actual_cost_myr - planned_cost_myr))) AS plan",
    )
    row_count, model_mae, baseline_mae = errors_df.first()
    assert row_count > 1000 and model_mae < 0.9 * baseline_mae


def test_holdout_costs_get_finite_predictions(spark, awkward_dir):
    holdout = [
        (cost["cost_id"], cost["planned_cost_myr"], cost["actual_cost_myr"])
        for cost in run_reference_query(awkward_dir, "loaded_costs").to_pylist()
        if cost["cost_date"] >= TRAINING_CUTOFF
    ]
    scored = cost_overrun_model(spark, awkward_dir).collect()
    assert_rows_equal(
        [r[:3] for r in scored], [c for c in holdout if c[1] and c[2] is not None]
    )
    assert all(0 <= row.predicted_cost_myr < math.inf for row in scored)


def test_holdout_actual_cost_does_not_leak_into_prediction(spark, tmp_path):
    def predict_cost(name, delivery):
        return (
            cost_overrun_model(spark, delivery.write(tmp_path / name))
            .first()
            .predicted_cost_myr
        )

    holdout = {"cost_id": "K2", "cost_date": CUTOFF_DATE}
    low_cost_pred = predict_cost(
        "cheap", Delivery().add(COSTS, **holdout, actual_cost_myr=1.0)
    )
    high_cost_pred = predict_cost(
        "dear", Delivery().add(COSTS, **holdout, actual_cost_myr=9000.0)
    )
    assert 1000 < low_cost_pred == high_cost_pred < 1100
    assert predict_cost("untrained", Delivery().change(COSTS, **holdout)) == 1000


def test_cost_model_learns_contractor_overrun_despite_outliers(spark, tmp_path):
    delivery = Delivery().change(COSTS, cost_date=CUTOFF_DATE)
    for i in range(1_000):
        actual_cost = 1e9 if i < 20 else 3000.0
        delivery.add(COSTS, cost_id=f"dear {i}", actual_cost_myr=actual_cost)
        delivery.add(
            COSTS, cost_id=f"fair {i}", contractor_id="C2", actual_cost_myr=1000.0
        )
    (scored_row,) = cost_overrun_model(spark, delivery.write(tmp_path)).collect()
    assert scored_row.predicted_cost_myr == pytest.approx(3000, rel=0.02)


def test_incident_model_holdout_auc_exceeds_threshold(spark, small_dir):
    scored = reportable_incident_model(spark, small_dir).collect()
    positive_scores, negative_scores = (
        np.array(
            [row.reportable_probability for row in scored if row.reportable is label]
        )
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert len(scored) > 300 and roc_auc > 0.7


def test_all_holdout_incidents_get_probabilities(spark, awkward_dir):
    holdout = [
        (incident["incident_id"], incident["reportable"])
        for incident in run_reference_query(awkward_dir, "loaded_incidents").to_pylist()
        if incident["incident_date"] >= TRAINING_CUTOFF
    ]
    scored = reportable_incident_model(spark, awkward_dir).collect()
    assert_rows_equal([row[:2] for row in scored], holdout)
    assert all(0 < row.reportable_probability < 1 for row in scored)


def test_holdout_labels_do_not_leak_into_incident_model(spark, tmp_path):
    delivery = Delivery().change(INCIDENTS, incident_date=CUTOFF_DATE, reportable=True)
    assert to_sorted_tuples(
        reportable_incident_model(spark, delivery.write(tmp_path))
    ) == [("I1", True, 0.5)]


def test_segments_have_low_variance_and_are_ordered_by_utilization(spark, small_dir):
    segments_pdf = equipment_usage_segments(spark, small_dir).toArrow().to_pandas()
    features = segments_pdf.set_index("equipment_id").sort_index()
    segment_no = features.pop("segment_no")

    usage = (
        run_reference_query(small_dir, "loaded_usage")
        .to_pandas()
        .set_index("equipment_id")
    )
    usage = usage[
        ["utilization_pct", "operating_hours", "maintenance_cost_myr"]
    ].astype(float)
    usage["maintenance_cost_myr"] = usage["maintenance_cost_myr"] > 0
    np.testing.assert_allclose(features, usage.groupby("equipment_id").mean())

    scaled = (features - features.mean()) / features.std()
    within_cluster_sse = (
        (scaled - scaled.groupby(segment_no).transform("mean")).pow(2).sum().sum()
    )
    assert within_cluster_sse <= 0.15 * scaled.pow(2).sum().sum()
    means = features.groupby(segment_no)["avg_utilization_pct"].mean()
    assert list(means.index) == [1, 2, 3, 4] and means.is_monotonic_increasing


@pytest.mark.parametrize(
    ("hours", "segments"), [((8, 8), [1, 1, 1]), ((8, 2), [2, 2, 1])]
)
def test_equipment_with_identical_usage_shares_segment(
    spark, tmp_path, hours, segments
):
    delivery = Delivery().add(USAGE, usage_id="nameless", equipment_id=None)
    for i, operating_hours in enumerate(hours, start=2):
        delivery.add(
            USAGE,
            usage_id=f"U{i}",
            equipment_id=f"E{i}",
            operating_hours=operating_hours,
        )
    actual_df = equipment_usage_segments(spark, delivery.write(tmp_path)).orderBy(
        "equipment_id"
    )
    assert [row.segment_no for row in actual_df.collect()] == segments
