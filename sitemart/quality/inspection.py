"""The three checks that stand between a staged star and its publication, counted in one action.

Every row-level test of the key guard, the gate and the load rules shares one pass over the staged
rows. Only the tests for uniqueness read them again, and then just their keys.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sitemart.errors import ConstraintError, ForeignKeyError
from sitemart.model.sources import PROGRESS, SOURCES
from sitemart.model.spec import Source
from sitemart.model.star import FACTS, TABLES
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import union_all
from sitemart.plans.cleaning import REJECTED, add_derived_columns
from sitemart.plans.star import StagedStar
from sitemart.quality.constraints import (
    get_column_violation_conditions,
    count_unique_key_violations,
)
from sitemart.quality.gate import (
    QualitySettings,
    QualityReport,
    get_violation_conditions,
    verdict_of,
)

# A counter is named by what it is for, a colon, and what it counts.
_SIZE = "size"
_GUARD = "guard"
_GATE = "gate"
_RULE = "rule"


@dataclass(frozen=True)
class ValidationResult:
    """What the checks found.

    Attributes:
        sizes: The rows of each of the eleven tables.
        unresolved: For each fact, the kept rows that lack a key which is not optional.
        verdict: The findings of the quality gate.
        violations: The offending rows of each broken load rule.
    """

    sizes: Counter[str]
    unresolved: Counter[str]
    verdict: QualityReport
    violations: Counter[str]

    def require_resolved_keys(self) -> None:
        """Stop the load at the first fact with an unknown id.

        Such rows are not quarantined: they mean that the masters were delivered incomplete.
        """
        for fact in FACTS:
            if self.unresolved[fact.name]:
                raise ForeignKeyError(fact.name, self.unresolved[fact.name])

    def enforce_load_rules(self) -> None:
        """Stop the load, naming every broken rule."""
        if self.violations:
            findings = sorted(self.violations.items())
            raise ConstraintError(
                [f"{finding} in {rows} rows" for finding, rows in findings]
            )


def validate_star(star: StagedStar, settings: QualitySettings) -> ValidationResult:
    """Run all checks. What is collected is bounded by the number of rules and tables."""
    days = star.kept(PROGRESS).groupBy("project_key", PROGRESS.date_column).count()
    counters = [
        _count_row_violations(star, settings),
        _count_primary_key_violations(star),
        star.census.selectExpr(f"'{_GATE}:input_rows'", "input_rows"),
        days.selectExpr(f"'{_GATE}:unique_project_date'", "count - 1"),
        count_unique_key_violations(star).selectExpr(
            f"'{_RULE}:' || finding", "row_count"
        ),
    ]
    named = union_all(rows.toDF("counter", "count") for rows in counters).filter(
        "count > 0"
    )
    found = {purpose: Counter() for purpose in (_SIZE, _GUARD, _GATE, _RULE)}
    for counter, count in named.groupBy("counter").sum().collect():
        purpose, _, name = counter.partition(":")
        found[purpose][name] = count
    return ValidationResult(
        found[_SIZE], found[_GUARD], verdict_of(found[_GATE], settings), found[_RULE]
    )


def _iter_row_checks(
    source: Source, settings: QualitySettings
) -> Iterator[tuple[str, str]]:
    """A counter and the SQL that adds one to it, for each test of a source's kept rows."""
    yield from (
        (f"{_RULE}:{finding}", test)
        for finding, test in get_column_violation_conditions(source).items()
    )
    for fact in (fact for fact in FACTS if fact.source is source):
        required = (d for d in fact.dimensions if d not in fact.optional)
        yield f"{_GUARD}:{fact.name}", " OR ".join(f"{d.key} IS NULL" for d in required)
        for rule, tests in get_violation_conditions(fact, settings).items():
            yield from ((f"{_GATE}:{rule}", test) for test in tests)


def _count_row_violations(star: StagedStar, settings: QualitySettings) -> DataFrame:
    """Test the unrounded values, since loading would turn an oversized number into a null.

    Rows are counted by the combination of tests that they fail, and only those few are taken apart.
    """

    def failures(source: Source) -> DataFrame:
        tests = _iter_row_checks(source, settings)
        labels = ", ".join(f"if({test}, '{counter}', NULL)" for counter, test in tests)
        failed = f"if({REJECTED}, '{_GATE}:rejected_rows', concat_ws(';', {labels})) AS counters"
        return add_derived_columns(star.staged[source], source).selectExpr(failed)

    combinations = union_all(map(failures, SOURCES)).groupBy("counters").count()
    return combinations.selectExpr(
        "explode(array_remove(split(counters, ';'), ''))", "count"
    )


def _count_primary_key_violations(star: StagedStar) -> DataFrame:
    """Count rows, and null or repeated primary keys, which fold into bitmaps before the shuffle."""
    keys = union_all(
        star.tables[table.name].selectExpr(
            f"'{_SIZE}:{table.name}' AS size_counter",
            f"'{_RULE}:{table.name} repeats or lacks ({table.key})' AS rule_counter",
            f"CAST({table.key} AS bigint) AS key",
        )
        for table in TABLES
    )
    buckets = summarize(
        keys,
        ["size_counter", "rule_counter", "bitmap_bucket_number(key) AS bucket"],
        row_count="count(*)",
        key_count="bitmap_count(bitmap_construct_agg(bitmap_bit_position(key)))",
    )
    return buckets.selectExpr(
        "stack(2, size_counter, row_count, rule_counter, row_count - key_count)"
    )
