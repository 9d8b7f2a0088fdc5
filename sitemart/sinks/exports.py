"""User-facing exports of a run: tables and rejected rows as CSV, plus the quality report."""

from pyspark.sql import DataFrame, SparkSession

from sitemart.concurrency import for_each
from sitemart.model.star import DIMENSIONS, FACTS, TABLES
from sitemart.plans.star import StagedStar
from sitemart.quality.gate import QualityReport, read_reports, write_report
from sitemart.sinks.csv_files import read_csv, write_csv
from sitemart.storage.snapshots import SnapshotStore

EXPORT_SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{
        fact.rejects_name: f"{fact.source.cleaned_schema}, reject_reason string"
        for fact in FACTS
    },
}

_QUALITY_REPORT_NAME = "quality_report"


class ExportStore:
    """A directory whose current exports all come from the last run that exported successfully."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.store = SnapshotStore(spark, path)

    def replace(
        self, star: StagedStar, report: QualityReport, run_id: str, target: str
    ) -> None:
        """Atomically replace the previous exports with this run's exports.

        The four fact tables account for nearly all the data and are gzipped; the rest is plain text.
        """
        dfs = {**star.tables, **star.rejects}
        for dimension in DIMENSIONS:
            dfs[dimension.name] = dfs[dimension.name].orderBy(dimension.key)
        draft = self.store.draft()
        fact_names = {fact.name for fact in FACTS}

        def write_export(name: str) -> None:
            write_csv(dfs[name], draft.new_folder(name), gzip=name in fact_names)

        for_each(self._spark, dfs, write_export)
        write_report(
            self._spark,
            report,
            f"{draft.new_folder(_QUALITY_REPORT_NAME)}/report.json",
            run_id,
            target,
        )
        draft.commit(run_id=run_id)

    def run_id(self) -> str | None:
        """Return the ID of the run that wrote the current exports, or None if there are none."""
        return self.store.latest().properties.get("run_id")

    def folder(self, name: str) -> str:
        """Return the directory of the named export in the latest snapshot."""
        paths = self.store.latest().paths(name)
        if not paths:
            raise FileNotFoundError(f"{self.store.root} has no export named {name}")
        return paths[0]

    def read(self, name: str) -> DataFrame:
        """Read a current table or reject export with its declared schema."""
        return read_csv(self._spark, self.folder(name), EXPORT_SCHEMAS[name])

    def report(self) -> DataFrame:
        """Read the current quality report as a single-row DataFrame."""
        return read_reports(self._spark, self.folder(_QUALITY_REPORT_NAME))
