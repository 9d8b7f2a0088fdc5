"""Exceptions raised when a batch is rejected."""

from collections.abc import Sequence


class LoadError(RuntimeError):
    """Base class for batch rejections. ``check`` names the check that failed."""

    check: str


class MissingSourceError(LoadError):
    """One or more of the ten sources are missing from the input directory."""

    check = "missing_source"

    def __init__(self, source_dir: str, sources: Sequence[str]) -> None:
        super().__init__(f"No files in {source_dir} for: {', '.join(sources)}")
        self.sources = tuple(sources)


class ForeignKeyError(LoadError):
    """A fact table references an id that is missing from the master data."""

    check = "foreign_key"

    def __init__(self, fact: str, rows: int) -> None:
        super().__init__(f"{fact} has {rows} rows with an id that no master knows")
        self.fact = fact


class QualityGateError(LoadError):
    """One or more quality rules failed."""

    check = "quality_gate"

    def __init__(self, rules: Sequence[str]) -> None:
        super().__init__(f"The batch breaks quality rules: {', '.join(rules)}")
        self.rules = tuple(rules)


class ConstraintError(LoadError):
    """Rows about to be loaded violate the warehouse's constraints."""

    check = "constraint"

    def __init__(self, violations: Sequence[str]) -> None:
        super().__init__(f"The batch breaks load rules: {'; '.join(violations)}")
        self.violations = tuple(violations)


class ReconciliationError(LoadError):
    """A target table's loaded row count does not match the expected row count."""

    check = "reconciliation"

    def __init__(self, table: str, expected_rows: int, loaded_rows: int) -> None:
        super().__init__(
            f"{table} holds {loaded_rows} rows, but {expected_rows} were built"
        )
        self.table = table
