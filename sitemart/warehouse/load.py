"""Load pipeline: build, validate, export and publish a batch's star schema, and record the run."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession

from sitemart.plans.batch import Batch
from sitemart.plans.star import StagedStar, build_star
from sitemart.quality.gate import QualitySettings, QualityReport
from sitemart.quality.inspection import ValidationResult, validate_star
from sitemart.sinks.exports import ExportStore
from sitemart.sinks.jdbc import Database
from sitemart.sources.layout import locate_sources
from sitemart.storage.scratch import temporary_stages
from sitemart.warehouse.catalog import CatalogSchema
from sitemart.warehouse.database import DatabaseWarehouse
from sitemart.warehouse.targets import (
    DEFAULT_CHUNK_ROWS,
    ChunkedWarehouse,
    SnapshotWarehouse,
    Warehouse,
)

logger = logging.getLogger(__name__)

SOURCE_FORMATS = ("csv", "parquet")
TARGETS = ("local", "cloud", "database")


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a load. Credentials are never persisted.

    Attributes:
        raw_data_dir: Directory containing the ten sources.
        processed_data_dir: Output directory for the CSV exports and the quality report.
        warehouse_dir: Root directory of the ``local`` target. For the ``cloud`` target it is an
            optional schema location.
        source_format: ``csv`` or ``parquet``.
        split_files: Split large CSV files across tasks and reject line breaks in quoted fields.
        warehouse_target: ``local`` for a ``SnapshotWarehouse`` named ``warehouse_schema``,
            ``cloud`` for a ``ChunkedWarehouse`` named ``cloud_schema`` in the Spark catalog
            ``cloud_database``, loaded in chunks of ``batch_size`` rows, or ``database`` for the
            schema ``warehouse_schema`` of the relational ``database``.
        skip_load: Only validate and export, leaving the warehouse and its run history unchanged.
    """

    raw_data_dir: str
    processed_data_dir: str
    warehouse_dir: str | None = None
    source_format: str = "csv"
    split_files: bool = False
    warehouse_target: str = "local"
    warehouse_schema: str = "site_dw"
    cloud_database: str = "spark_catalog"
    cloud_schema: str = "site_dw_cloud"
    batch_size: int = DEFAULT_CHUNK_ROWS
    quality: QualitySettings = field(default_factory=QualitySettings)
    skip_load: bool = False
    database: Database | None = None

    def __post_init__(self) -> None:
        if self.source_format not in SOURCE_FORMATS:
            raise ValueError(
                f"source_format is one of {SOURCE_FORMATS}, not {self.source_format!r}"
            )
        if self.target not in TARGETS:
            raise ValueError(
                f"warehouse_target is one of {TARGETS}, not {self.warehouse_target!r}"
            )
        if self.target == "local" and not (self.warehouse_dir or self.skip_load):
            raise ValueError("The local target needs a warehouse_dir")
        if self.target == "database" and not (self.database or self.skip_load):
            raise ValueError("This warehouse_target needs a database")

    @property
    def target(self) -> str:
        return self.warehouse_target.lower()

    def as_recorded(self) -> dict:
        """Return the settings for the run history, which persists only an allow-listed subset."""
        return asdict(self) | asdict(self.quality) | {"database": None}


def open_warehouse(spark: SparkSession, settings: LoadSettings) -> Warehouse:
    """Return the configured warehouse without creating its schema or tables."""
    if settings.target == "database":
        return DatabaseWarehouse(spark, settings.database, settings.warehouse_schema)
    if settings.target == "cloud":
        schema = CatalogSchema(spark, settings.cloud_database, settings.cloud_schema)
        return ChunkedWarehouse(schema, settings.batch_size, settings.warehouse_dir)
    return SnapshotWarehouse(spark, settings.warehouse_dir, settings.warehouse_schema)


def run_load(spark: SparkSession, settings: LoadSettings) -> QualityReport:
    """Load one batch. A rejected batch raises ``LoadError`` and changes no published table."""
    run = LoadRun(spark, settings)
    with temporary_stages():
        if settings.skip_load:
            return run.check_and_export()
        return run.load_into(open_warehouse(spark, settings))


def roll_back(warehouse: SnapshotWarehouse, batch_no: int | None = None) -> None:
    """Roll back to an earlier batch and record the rollback as a run."""
    warehouse.create()
    settings = {"warehouse_target": "local", "warehouse_schema": warehouse.schema.name}
    with warehouse.runs.recording(settings):
        warehouse.restore(batch_no)


class LoadRun:
    """A single load attempt. Intermediate results remain available after a failure.

    Pass ``read_batch`` to supply the batch instead of reading the configured source files.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: LoadSettings,
        read_batch: Callable[[], Batch] | None = None,
    ) -> None:
        self.run_id = str(uuid4())
        self.exports = ExportStore(spark, settings.processed_data_dir)
        self.star: StagedStar | None = None
        self.inspection: ValidationResult | None = None
        self._spark = spark
        self._settings = settings
        self._read = read_batch or self._read_batch
        self._log = logging.LoggerAdapter(logger, {"run_id": self.run_id})

    def check_and_export(self) -> QualityReport:
        """Build, validate and export the star schema, then enforce the quality gate.

        Exports are written before the gate is enforced so that a failed batch can be
        investigated.
        """
        self.star = build_star(self._read())
        self._log.info("Built the star from %s", self._settings.raw_data_dir)
        self.inspection = validate_star(self.star, self._settings.quality)
        self.inspection.require_resolved_keys()
        report = self.inspection.verdict
        self.exports.replace(self.star, report, self.run_id, self._settings.target)
        self._log.info(
            "Exported %d input rows, %d of them rejected",
            report.input_rows,
            report.rejected_rows,
        )
        report.enforce()
        return report

    def prepare(self, warehouse: Warehouse) -> QualityReport:
        """Start the run, then validate and export the batch, recording any failure."""
        warehouse.create()
        warehouse.runs.open_run(self.run_id, self._settings.as_recorded())
        with warehouse.runs.failing_on_error(self.run_id):
            report = self.check_and_export()
            self.inspection.enforce_load_rules()
        return report

    def load_into(self, warehouse: Warehouse) -> QualityReport:
        """Validate and export the batch, publish it if it passes, and record the outcome."""
        report = self.prepare(warehouse)
        with warehouse.runs.failing_on_error(self.run_id):
            warehouse.load(self.star.tables)
        # The batch is already published, so later errors must not mark the run as failed.
        warehouse.runs.close_succeeded(
            self.run_id, report.input_rows, report.rejected_rows
        )
        self._log.info("Published the batch to the %s target", self._settings.target)
        try:
            warehouse.analyze()
        except Exception as error:
            self._log.warning("The batch is live, but without statistics. %s", error)
        return report

    def _read_batch(self) -> Batch:
        source_dir = self._settings.raw_data_dir
        if self._settings.source_format == "csv":
            return Batch.from_csv(
                self._spark, source_dir, split_files=self._settings.split_files
            )
        locate_sources(self._spark, source_dir, "parquet")
        return Batch.from_parquet(self._spark, source_dir)
