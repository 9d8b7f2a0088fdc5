"""Run loads against a sandbox warehouse in a scratch directory."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import SparkSession

from sitemart.errors import LoadError
from sitemart.model.star import DIMENSIONS
from sitemart.operators.aggregate import count_rows
from sitemart.plans.batch import Batch
from sitemart.plans.star import build_star
from sitemart.storage.scratch import create_scratch_dir, temporary_stages
from sitemart.warehouse.load import LoadRun, LoadSettings
from sitemart.warehouse.targets import SnapshotWarehouse


@dataclass(frozen=True)
class LoadAttempt:
    """The outcome of a load run and the batch that was live afterwards."""

    run: LoadRun
    error: LoadError | None
    exported: bool
    live_batch: int

    @property
    def failed_at(self) -> str | None:
        return self.error.check if self.error else None


class SandboxWarehouse:
    """A temporary, initially empty warehouse with a unique schema name."""

    def __init__(self, spark: SparkSession) -> None:
        self.folder = create_scratch_dir(spark, "rehearsal")
        self.warehouse = SnapshotWarehouse(
            spark, f"{self.folder}/warehouse", f"rehearsal_{uuid4().hex[:12]}"
        )
        self._spark = spark

    def settings(self, raw_data_dir: str, **overrides) -> LoadSettings:
        """Return settings to load Parquet sources into this warehouse, applying ``overrides``."""
        defaults = LoadSettings(
            raw_data_dir,
            f"{self.folder}/exports",
            self.warehouse.store.root,
            source_format="parquet",
            warehouse_schema=self.warehouse.schema.name,
        )
        return replace(defaults, **overrides)

    def load(
        self,
        raw_data_dir: str,
        read_batch: Callable[[], Batch] | None = None,
        **overrides,
    ) -> LoadAttempt:
        """Run a full load, capturing any ``LoadError`` in the result instead of raising it."""
        run = LoadRun(self._spark, self.settings(raw_data_dir, **overrides), read_batch)
        return self._attempt(run, lambda: run.load_into(self.warehouse))

    def load_halfway(self, raw_data_dir: str) -> LoadAttempt:
        """Simulate a crash by stopping a load after it writes the dimension tables."""
        run = LoadRun(self._spark, self.settings(raw_data_dir))

        def run_partial_load() -> None:
            run.prepare(self.warehouse)
            self.warehouse.write_tables(
                self.warehouse.store.draft(), DIMENSIONS, run.star.tables
            )

        return self._attempt(run, run_partial_load)

    def publish_unchecked(self, batch: Batch) -> SnapshotWarehouse:
        """Publish a batch for inspection, bypassing the quality gate and the load rules."""
        self.warehouse.create()
        with temporary_stages():
            self.warehouse.load(build_star(batch, stage_facts=False).tables)
        return self.warehouse

    def sizes(self, batch_no: int) -> dict[str, int]:
        """Return the row count of each stored table in a batch."""
        store = self.warehouse.store
        snapshot = store.at(batch_no)
        return count_rows({name: snapshot.read(name) for name in store.schemas})

    def _attempt(self, run: LoadRun, load_fn: Callable[[], object]) -> LoadAttempt:
        error = None
        try:
            with temporary_stages():
                load_fn()
        except LoadError as load_error:
            error = load_error
        return LoadAttempt(
            run, error, run.exports.run_id() == run.run_id, self.warehouse.live_batch()
        )
