"""Entry points that run warehouse scenarios on the data in ``source_dir`` and report the results.

Each runs the real jobs against a sandbox warehouse. To load a persistent warehouse, use
``sitemart.warehouse.load.run_load``.
"""

from collections.abc import Mapping
from contextlib import suppress
from datetime import UTC, date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from sitemart.concurrency import for_each
from sitemart.errors import ForeignKeyError, QualityGateError
from sitemart.frames import create_literal_df
from sitemart.functions.numbers import total
from sitemart.model.star import TABLES
from sitemart.operators.aggregate import compare_versions, count_rows, summarize
from sitemart.operators.joins import union_all
from sitemart.plans.batch import Batch
from sitemart.plans.star import build_star
from sitemart.quality.gate import QualitySettings
from sitemart.quality.references import audit_stored_keys
from sitemart.reports.views import VIEWS
from sitemart.sinks.csv_files import read_csv
from sitemart.sinks.exports import EXPORT_SCHEMAS
from sitemart.sources.archive import restore_archive
from sitemart.sources.parquet import read_run_events
from sitemart.storage.scratch import create_scratch_dir, temporary_stages
from sitemart.warehouse import runs
from sitemart.warehouse.changes import build_change_feed
from sitemart.warehouse.drill import drill_through
from sitemart.warehouse.load import LoadRun, roll_back
from sitemart.warehouse.rehearsal import LoadAttempt, SandboxWarehouse
from sitemart.warehouse.targets import (
    DEFAULT_CHUNK_ROWS,
    ChunkedWarehouse,
    SnapshotWarehouse,
)

MID_YEAR_CLOSE = datetime(2025, 7, 1, tzinfo=UTC)


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load and return the built and published row counts for each table."""
    sandbox = SandboxWarehouse(spark)
    attempt = sandbox.load(source_dir)
    built_counts = attempt.run.inspection.sizes if attempt.run.inspection else {}
    load_results = create_literal_df(
        spark,
        [
            (t.name, built_counts.get(t.name, 0), attempt.failed_at, attempt.run.run_id)
            for t in TABLES
        ],
        "table_name string, built_rows bigint, failed_at string, run_id string",
    )
    published = sandbox.warehouse.tables()
    keys = union_all(
        published[t.name].selectExpr(
            f"'{t.name}' AS table_name", f"CAST({t.key} AS bigint) AS key"
        )
        for t in TABLES
    )
    published_stats = summarize(
        keys, ["table_name"], published_rows="count(*)", max_key="max(key)"
    )
    return (
        load_results.join(published_stats, "table_name", "left")
        .join(sandbox.warehouse.runs.history(), "run_id")
        .selectExpr(
            "table_name",
            "built_rows",
            "coalesce(published_rows, 0) AS published_rows",
            "max_key",
            "status AS run_status",
            "failed_at",
        )
    )


def warehouse_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and export a batch without loading it, then count each export's rows and columns."""
    run = LoadRun(spark, SandboxWarehouse(spark).settings(source_dir, skip_load=True))
    with temporary_stages(), suppress(ForeignKeyError, QualityGateError):
        run.check_and_export()
    if run.exports.run_id() is None:
        rows = [(name, None, None, None) for name in EXPORT_SCHEMAS]
    else:
        exports = for_each(
            spark,
            EXPORT_SCHEMAS,
            lambda name: read_csv(spark, run.exports.folder(name)),
        )
        rows = [
            (name, row_count, len(exports[name].columns), run.inspection.verdict.passed)
            for name, row_count in count_rows(exports).items()
        ]
    schema = (
        "export_name string, row_count bigint, column_count int, gate_passed boolean"
    )
    return create_literal_df(spark, rows, schema)


def warehouse_blocked_reload(
    spark: SparkSession,
    source_dir: str,
    reject_thresholds: tuple[float, ...] = (0.05, 0.01),
) -> DataFrame:
    """Load the batch once per reject threshold. A blocked run leaves the previous batch live."""
    sandbox = SandboxWarehouse(spark)
    attempts = {
        run_no: sandbox.load(source_dir, quality=QualitySettings(threshold))
        for run_no, threshold in enumerate(reject_thresholds, start=1)
    }
    return _summarize_attempts(sandbox, attempts).selectExpr(
        "attempt_no AS run_no",
        "status AS run_status",
        "failed_at",
        "failed_rules",
        "report_written",
        "live_attempt_no AS live_run_no",
        "live_rows",
    )


def csv_delivery_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load archived CSV deliveries in order. A failed load leaves the last valid batch live."""
    deliveries = restore_archive(spark, source_dir)
    sandbox = SandboxWarehouse(spark)

    def read_delivery(delivery_no: int) -> Batch:
        delivery_dir = deliveries.folder(delivery_no)
        csv_batch = Batch.from_csv(spark, delivery_dir)
        delivery = deliveries.only(delivery_no)
        return Batch(
            spark,
            lambda source: delivery.in_archived_order(source, csv_batch.raw(source)),
        )

    attempts = {
        delivery_no: sandbox.load(
            deliveries.folder(delivery_no), partial(read_delivery, delivery_no)
        )
        for delivery_no in deliveries.contents()
    }
    return _summarize_attempts(sandbox, attempts).selectExpr(
        "attempt_no AS delivery_no",
        "status AS run_status",
        "failed_at",
        "source_rows",
        "accepted_rows",
        "rejected_rows",
        "reject_ratio",
        "live_attempt_no AS live_delivery_no",
        "live_rows",
    )


def warehouse_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a mid-load crash and rerun. Readers see no partial data and no duplicates."""
    sandbox = SandboxWarehouse(spark)
    stopped = sandbox.load_halfway(source_dir)
    restarted = sandbox.load(source_dir)
    stop_counts, restart_counts = (
        sandbox.sizes(attempt.live_batch) for attempt in (stopped, restarted)
    )
    status_by_run = dict(
        sandbox.warehouse.runs.history().select("run_id", "status").collect()
    )
    statuses = status_by_run[stopped.run.run_id], status_by_run[restarted.run.run_id]
    return create_literal_df(
        spark,
        [
            (t.name, stop_counts[t.name], restart_counts[t.name], *statuses)
            for t in TABLES
        ],
        "table_name string, rows_after_stop bigint, rows_after_restart bigint, "
        "first_status string, second_status string",
    )


def chunked_load_reconciliation(
    spark: SparkSession, source_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Load catalog tables in chunks, reload them, and reconcile each table's row count."""
    sandbox = SandboxWarehouse(spark)
    target = ChunkedWarehouse(
        sandbox.warehouse.schema, chunk_rows, sandbox.warehouse.store.root
    )
    target.create()
    with temporary_stages():
        tables = build_star(Batch.from_parquet(spark, source_dir)).tables
        target.load(tables)
        counts = target.load(tables)
    total_rows = sum(count.loaded_rows for count in counts)
    return create_literal_df(
        spark,
        [
            (name, position, expected, loaded, expected == loaded, total_rows)
            for position, (name, expected, loaded) in enumerate(counts, start=1)
        ],
        "table_name string, load_position int, expected_rows bigint, loaded_rows bigint, "
        "reconciled boolean, total_loaded_rows bigint",
    )


def warehouse_reload(
    spark: SparkSession, source_dir: str, cutoff: datetime = MID_YEAR_CLOSE
) -> DataFrame:
    """Publish the data landed before ``cutoff``, reload the full batch, and compare row counts."""
    full_batch = Batch.from_parquet(spark, source_dir)
    sandbox = SandboxWarehouse(spark)
    counts_before = count_rows(
        sandbox.publish_unchecked(full_batch.landed_before(cutoff)).tables()
    )
    counts_after = count_rows(sandbox.publish_unchecked(full_batch).tables())
    rows = [
        (table.name, counts_before[table.name], counts_after[table.name])
        for table in TABLES
    ]
    return create_literal_df(
        spark, rows, "table_name string, rows_before bigint, rows_after bigint"
    )


def warehouse_switch_rollback(
    spark: SparkSession, source_dir: str, cutoff: datetime = MID_YEAR_CLOSE
) -> DataFrame:
    """Return the costs SQL clients see after a publish, a failed publish, a retry and a rollback.

    The first batch holds the data landed before ``cutoff``. The second is written but fails to
    publish because of a concurrent commit.
    """
    full_batch = Batch.from_parquet(spark, source_dir)
    warehouse = SandboxWarehouse(spark).warehouse
    record_run = partial(warehouse.runs.recording, {"raw_data_dir": source_dir})
    warehouse.create()
    with temporary_stages() as materialize:
        cutoff_star, full_star = for_each(
            spark, [full_batch.landed_before(cutoff), full_batch], build_star
        ).values()
        with record_run():
            warehouse.load(cutoff_star.tables)
        cost_snapshots = [materialize(_get_published_costs(warehouse, 1))]
        with suppress(FileExistsError), record_run():
            stale_draft = warehouse.store.draft()
            warehouse.write_tables(stale_draft, TABLES, full_star.tables)
            warehouse.store.draft().commit()
            warehouse.publish(stale_draft)
        cost_snapshots.append(materialize(_get_published_costs(warehouse, 2)))
        with record_run():
            warehouse.load(full_star.tables)
        cost_snapshots.append(materialize(_get_published_costs(warehouse, 3)))
    roll_back(warehouse)
    return union_all([*cost_snapshots, _get_published_costs(warehouse, 4)])


def warehouse_change_feed(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = MID_YEAR_CLOSE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the change feed between the star schema as of ``cutoff`` and as of now."""
    full_batch = Batch.from_parquet(spark, source_dir)
    changes_dir = output_dir or create_scratch_dir(spark, "changes")
    batches = [full_batch.landed_before(cutoff), full_batch]
    with temporary_stages():
        stars = for_each(spark, batches, partial(build_star, keep_ids=True))
        changes = build_change_feed(*stars.values())
        changes.write.parquet(changes_dir)
    return spark.read.schema(changes.schema).parquet(changes_dir)


def warehouse_drill_through(
    spark: SparkSession,
    source_dir: str,
    period: tuple[date, date] = (date(2025, 3, 15), date(2025, 4, 14)),
    project_id: str = "PJ1",
    material_id: str = "MT01",
) -> DataFrame:
    """Publish the star schema and query facts by period, project, material or reportable flag."""
    warehouse = SandboxWarehouse(spark).publish_unchecked(
        Batch.from_parquet(spark, source_dir)
    )
    warehouse.analyze()
    return drill_through(warehouse.schema, period, project_id, material_id)


def catalog_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a new schema over published files and count the rows in each table and view."""
    original = SandboxWarehouse(spark).publish_unchecked(
        Batch.from_parquet(spark, source_dir)
    )
    recovered = SnapshotWarehouse(
        spark, original.store.root, f"{original.schema.name}_recovered"
    )
    recovered.create()
    relations = {
        relation.name: recovered.schema.read(relation.name)
        for relation in TABLES + VIEWS
    }
    return create_literal_df(
        spark, count_rows(relations).items(), "relation_name string, row_count bigint"
    )


def view_refresh(
    spark: SparkSession, source_dir: str, cutoff: datetime = MID_YEAR_CLOSE
) -> DataFrame:
    """Publish the data landed before ``cutoff``, then the full batch, and compare the SQL views."""
    full_batch = Batch.from_parquet(spark, source_dir)
    sandbox = SandboxWarehouse(spark)

    def publish_views(batch: Batch) -> dict[str, DataFrame]:
        schema = sandbox.publish_unchecked(batch).schema
        return for_each(spark, [view.name for view in VIEWS], schema.read)

    return compare_versions(
        publish_views(full_batch.landed_before(cutoff)),
        publish_views(full_batch),
        "view_name",
    )


def table_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema, compute catalog statistics, and return them by column."""
    warehouse = SandboxWarehouse(spark).publish_unchecked(
        Batch.from_parquet(spark, source_dir)
    )
    warehouse.analyze()
    return warehouse.statistics()


def constraint_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema and validate every fact-to-dimension foreign key."""
    warehouse = SandboxWarehouse(spark).publish_unchecked(
        Batch.from_parquet(spark, source_dir)
    )
    return audit_stored_keys(warehouse.tables())


def etl_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record the reported start events, then the end events, and return one row per run."""
    events = read_run_events(spark, source_dir)
    ledger = _create_ledger_with_open_runs(events)
    ledger.record(events.filter("status IN ('SUCCESS', 'FAILED')"))
    return ledger.history().drop("config_snapshot")


def run_config_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seven allow-listed settings stored for each run, which exclude credentials."""
    return runs.run_settings(
        _create_ledger_with_open_runs(read_run_events(spark, source_dir)).history()
    )


def run_health_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly status counts, reject ratio and median duration for the reported runs."""
    return runs.monthly_health(runs.run_history(read_run_events(spark, source_dir)))


def unfinished_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reported runs that started but never finished."""
    return runs.unfinished_runs(runs.run_history(read_run_events(spark, source_dir)))


def run_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row counts, duration and throughput for each successful reported run."""
    return runs.run_throughput(runs.run_history(read_run_events(spark, source_dir)))


def run_failure_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the reported run failures by error message."""
    return runs.failure_causes(runs.run_history(read_run_events(spark, source_dir)))


def _get_published_costs(warehouse: SnapshotWarehouse, stage_no: int) -> DataFrame:
    """Return project costs from the fact table and the budget view, with the latest run status."""
    schema = warehouse.schema.name
    return warehouse.spark.sql(f"""
        WITH booked AS (
          SELECT project_key, count(*) AS entries, {total("actual_cost_myr")} AS table_cost_myr
          FROM {schema}.fact_project_costs
          GROUP BY project_key
        )
        SELECT {stage_no} AS stage_no, project_key, project.project_id,
               coalesce(entries, 0) AS cost_rows, table_cost_myr,
               report.actual_cost_myr AS view_cost_myr,
               (SELECT max_by(status, started_at) FROM {schema}.etl_run) AS run_status
        FROM {schema}.dim_project project
        LEFT JOIN booked USING (project_key)
        LEFT JOIN {schema}.vw_budget_vs_actual report ON report.project_id <=> project.project_id
    """)


def _create_ledger_with_open_runs(events: DataFrame) -> runs.RunLedger:
    warehouse = SandboxWarehouse(events.sparkSession).warehouse
    warehouse.create()
    warehouse.runs.record(events.filter("status = 'RUNNING'"))
    return warehouse.runs


def _summarize_attempts(
    sandbox: SandboxWarehouse, attempts: Mapping[int, LoadAttempt]
) -> DataFrame:
    """Join load attempts to the run history, showing which attempt's batch was live after each."""
    attempt_by_batch = {0: None}
    get_row_counts = cache(sandbox.sizes)
    rows = [
        (
            attempt_no,
            attempt.run.run_id,
            attempt.failed_at,
            (
                ", ".join(attempt.error.rules)
                if isinstance(attempt.error, QualityGateError)
                else None
            ),
            attempt.exported,
            attempt_by_batch.setdefault(attempt.live_batch, attempt_no),
            sum(get_row_counts(attempt.live_batch).values()),
        )
        for attempt_no, attempt in attempts.items()
    ]
    schema = (
        "attempt_no int, run_id string, failed_at string, failed_rules string, "
        "report_written boolean, live_attempt_no int, live_rows bigint"
    )
    warehouse = sandbox.warehouse
    if not attempts:
        warehouse.create()
    return create_literal_df(warehouse.spark, rows, schema).join(
        warehouse.runs.history(), "run_id"
    )
