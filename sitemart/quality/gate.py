"""The quality gate: six rules that a batch must pass before it is published."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from sitemart.errors import QualityGateError
from sitemart.model.sources import SOURCES
from sitemart.model.spec import Bounds, Fact
from sitemart.model.star import (
    DIM_MATERIAL,
    DIM_WORKER,
    FACT_COSTS,
    FACT_PROGRESS,
    FACT_USAGE,
    FACTS,
)
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import union_all
from sitemart.plans.batch import Batch
from sitemart.plans.cleaning import REJECTED
from sitemart.plans.star import link
from sitemart.storage.files import FileSystem

NOT_LOADED = "not_loaded"

REPORT_SCHEMA = (
    "run_id string, warehouse_target string, generated_at timestamp, input_rows bigint, "
    "accepted_rows bigint, rejected_rows bigint, reject_ratio decimal(8,6), passed boolean, "
    "checks array<struct<name: string, passed: boolean, failed_rows: bigint, description: string>>"
)

# Rules that pass only with zero violations, in report order, with what each one counts.
_VIOLATION_COUNT_RULES = {
    "unique_project_date": "Progress reports beyond the first for a project and day",
    "progress_in_range": "Planned or actual percentages outside the gate's progress bounds",
    "costs_non_negative": "Cost entries with a planned or actual amount below zero",
    "equipment_hours_in_range": "Usage records whose operating hours are outside the gate's bounds",
    "required_foreign_keys_present": "Missing project, date, contractor, equipment or site keys",
}
_REJECT_RATIO_RULE = "reject_ratio_below_threshold"

# These foreign keys are nullable in the warehouse, so the gate does not check them.
_NULLABLE_DIMENSIONS = (DIM_MATERIAL, DIM_WORKER)


@dataclass(frozen=True)
class QualitySettings:
    """Pass/fail thresholds for the quality gate. They do not affect which rows are quarantined."""

    reject_threshold: float = 0.05
    progress_min: float = 0
    progress_max: float = 100
    equipment_hours_min: float = 0
    equipment_hours_max: float = 24


@dataclass(frozen=True)
class CheckResult:
    """The result of evaluating one rule."""

    name: str
    passed: bool
    failed_rows: int
    description: str


@dataclass(frozen=True)
class QualityReport:
    """Quality gate results for one batch."""

    input_rows: int
    rejected_rows: int
    checks: tuple[CheckResult, ...]

    @property
    def failed_rules(self) -> list[str]:
        return [check.name for check in self.checks if not check.passed]

    @property
    def passed(self) -> bool:
        return not self.failed_rules

    def enforce(self) -> None:
        """Raise ``QualityGateError`` listing the failed rules, if any."""
        if not self.passed:
            raise QualityGateError(self.failed_rules)


def evaluate_batch(batch: Batch, *limits: QualitySettings) -> list[QualityReport]:
    """Evaluate a batch against each of ``limits`` in one pass, without building the star schema."""
    latest_dfs = {
        f: add_placeholder_keys(batch, f, batch.last_rows(f.source)) for f in FACTS
    }
    violation_count_dfs = [tally(fact, df, limits) for fact, df in latest_dfs.items()]
    input_count_dfs = [
        batch.raw(source).selectExpr("1L AS input_rows") for source in SOURCES
    ]
    counts_df = union_all([*violation_count_dfs, *input_count_dfs])

    def build_totals_expr(index: int) -> str:
        counters = {name: name for name in ("input_rows", "rejected_rows")}
        counters |= {rule: f"{rule}[{index}]" for rule in _VIOLATION_COUNT_RULES}
        sum_exprs = (
            f"'{name}', coalesce(sum({sql}), 0)" for name, sql in counters.items()
        )
        return f"map({', '.join(sum_exprs)})"

    totals = counts_df.selectExpr(*map(build_totals_expr, range(len(limits)))).first()
    return list(map(verdict_of, totals, limits))


def verdict_of(counts: Mapping[str, int], settings: QualitySettings) -> QualityReport:
    """Build a report from ``input_rows``, ``rejected_rows`` and per-rule violation counts."""
    input_rows = counts["input_rows"]
    rejected_rows = counts["rejected_rows"]
    checks = [
        CheckResult(name, not counts[name], counts[name], text)
        for name, text in _VIOLATION_COUNT_RULES.items()
    ]
    checks.append(
        _check_reject_ratio(rejected_rows, input_rows, settings.reject_threshold)
    )
    return QualityReport(input_rows, rejected_rows, tuple(checks))


def write_report(
    spark: SparkSession,
    verdict: QualityReport,
    path: str,
    run_id: str,
    target: str = NOT_LOADED,
) -> None:
    """Write the quality report to a new JSON file, whether the batch passed or failed."""
    report = {
        "run_id": run_id,
        "warehouse_target": target,
        "generated_at": datetime.now(UTC).isoformat(timespec="milliseconds"),
        "input_rows": verdict.input_rows,
        "accepted_rows": verdict.input_rows - verdict.rejected_rows,
        "rejected_rows": verdict.rejected_rows,
        "reject_ratio": float(
            round(Fraction(verdict.rejected_rows, verdict.input_rows or 1), 6)
        ),
        "passed": verdict.passed,
        "checks": [asdict(check) for check in verdict.checks],
    }
    FileSystem(spark, path).write_text(path, json.dumps(report, indent=2))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read saved reports, one row per report, with the rule results nested in ``checks``."""
    return spark.read.schema(REPORT_SCHEMA).json(path, multiLine=True)


def add_placeholder_keys(batch: Batch, fact: Fact, rows: DataFrame) -> DataFrame:
    """Add the foreign keys the gate checks, without assigning surrogate keys or storing dimensions.

    The rules only check keys for nulls and equality, so a matched natural key can be used in place
    of its surrogate key.
    """
    placeholder_dims = {
        d: batch.ids(d.source).selectExpr("*", f"array({d.natural_key}) AS {d.key}")
        for d in fact.dimensions
        if d not in _NULLABLE_DIMENSIONS
    }
    return link(rows, placeholder_dims)


def tally(
    fact: Fact,
    rows: DataFrame,
    limits: Sequence[QualitySettings],
    judged: str = f"NOT {REJECTED}",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return partial counts of a fact's rejected rows and rule violations, for the caller to sum.

    Violations are counted only for rows matching the ``judged`` SQL predicate. Each rule's column
    is an array with one count per entry in ``limits``.
    """
    count_exprs = defaultdict(list)
    for settings in limits:
        for rule, conditions in get_violation_conditions(fact, settings).items():
            count_exprs[rule].append(
                " + ".join(f"count_if({judged} AND {c})" for c in conditions)
            )
    if fact is FACT_PROGRESS:
        by = [*by, "project_key", fact.source.date_column]
        count_exprs["unique_project_date"] = [
            f"greatest(count_if({judged}) - 1, 0)"
        ] * len(limits)
    array_exprs = {
        rule: f"array({', '.join(exprs)})" for rule, exprs in count_exprs.items()
    }
    return summarize(rows, by, rejected_rows=f"count_if({REJECTED})", **array_exprs)


def get_violation_conditions(
    fact: Fact, settings: QualitySettings
) -> dict[str, list[str]]:
    """Return SQL conditions for each of a fact's row-level rules. Each match is one violation."""
    progress_bounds = Bounds(settings.progress_min, settings.progress_max)
    hours_bounds = Bounds(settings.equipment_hours_min, settings.equipment_hours_max)
    required_keys = [d.key for d in fact.dimensions if d not in _NULLABLE_DIMENSIONS]
    rules_by_fact = {
        FACT_PROGRESS: {
            "progress_in_range": [
                f"({progress_bounds.excludes(column)}) IS NOT FALSE"
                for column in ("planned_progress_pct", "actual_progress_pct")
            ]
        },
        FACT_COSTS: {
            "costs_non_negative": ["least(planned_cost_myr, actual_cost_myr) < 0"]
        },
        FACT_USAGE: {
            "equipment_hours_in_range": [
                f"({hours_bounds.excludes('operating_hours')}) IS NOT FALSE"
            ]
        },
    }
    null_key_conditions = [
        f"{key} IS NULL" for key in (*required_keys, fact.source.date_column)
    ]
    return {
        **rules_by_fact.get(fact, {}),
        "required_foreign_keys_present": null_key_conditions,
    }


def _check_reject_ratio(
    rejected_rows: int, input_rows: int, threshold: float
) -> CheckResult:
    """Check the unrounded reject ratio. A batch exactly at the threshold fails."""
    passed = rejected_rows / (input_rows or 1) < threshold
    description = (
        f"Quarantined rows, once they reach a share of {threshold:g} of the batch"
    )
    return CheckResult(
        _REJECT_RATIO_RULE, passed, 0 if passed else rejected_rows, description
    )
