"""End-to-end warehouse load tests covering published tables, exports and run history."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sitemart.errors import MissingSourceError, QualityGateError, ReconciliationError
from sitemart.model.sources import (
    COSTS,
    MATERIALS,
    PROGRESS,
    PROJECTS,
    SITES,
    SOURCES,
    USAGE,
)
from sitemart.model.star import TABLES
from sitemart.sinks.exports import ExportStore
from sitemart.warehouse.catalog import CatalogSchema
from sitemart.warehouse.load import LoadRun, LoadSettings, open_warehouse, run_load
from sitemart.warehouse.queries import (
    MID_YEAR_CLOSE,
    table_statistics,
    view_refresh,
    warehouse_change_feed,
    warehouse_reload,
    warehouse_switch_rollback,
)
from sitemart.warehouse.rehearsal import SandboxWarehouse
from tests.comparison import assert_rows_equal, run_reference_query, to_sorted_tuples
from tests.one_row_batch import Delivery


@pytest.fixture
def settings(tmp_path):
    schema_name = f"dw_{uuid4().hex}"
    dirs = (
        str(tmp_path / dir_name) for dir_name in ("raw", "exports", "the warehouse")
    )
    return LoadSettings(
        *dirs,
        source_format="parquet",
        warehouse_schema=schema_name,
        cloud_schema=schema_name,
    )


@pytest.fixture(scope="module")
def earlier_dir(awkward_dir, tmp_path_factory):
    """Return a directory of the edge-case records received before the mid-year close."""
    snapshot_dir = tmp_path_factory.mktemp("earlier")
    for source in SOURCES:
        source_table = pq.read_table(f"{awkward_dir}/{source.name}.parquet")
        snapshot_table = source_table.filter(pc.field("received_at") < MID_YEAR_CLOSE)
        pq.write_table(snapshot_table, snapshot_dir / f"{source.name}.parquet")
    return str(snapshot_dir)


def local(path):
    return Path(path.removeprefix("file:"))


def test_rejected_reload_is_exported_and_logged_but_not_published(
    spark, settings, tmp_path
):
    Delivery().add(PROJECTS, project_id="P0").write(tmp_path / "raw")
    assert run_load(spark, settings).passed
    exports = ExportStore(spark, settings.processed_data_dir)
    warehouse = open_warehouse(spark, settings)
    first_run_id = exports.run_id()
    (csv_file,) = local(exports.folder("dim_project")).glob("*.csv")
    assert [line[:5] for line in csv_file.read_text().splitlines()[1:]] == [
        "1,P0,",
        "2,P1,",
    ]

    invalid_dir = Delivery().change(COSTS, actual_cost_myr=-1.0).write(tmp_path / "bad")
    with pytest.raises(QualityGateError):
        run_load(spark, replace(settings, raw_data_dir=invalid_dir))

    assert warehouse.schema.read("vw_budget_vs_actual").first().actual_cost_myr == 1100
    assert warehouse.schema.read("dim_project").count() == 2
    assert exports.read("dim_project").count() == 1
    assert exports.read("fact_project_costs_rejects").first().actual_cost_myr == -1
    report = exports.report().first()
    assert (report.passed, report.warehouse_target, len(report.checks)) == (
        False,
        "local",
        6,
    )
    assert report.generated_at is not None

    runs_by_id = {run.run_id: run for run in warehouse.runs.history().collect()}
    succeeded = runs_by_id[first_run_id]
    failed = runs_by_id[report.run_id]
    assert (succeeded.status, succeeded.source_rows, succeeded.reject_ratio) == (
        "SUCCESS",
        11,
        0,
    )
    assert (failed.status, failed.source_rows) == ("FAILED", None)
    assert "reject_ratio_below_threshold" in failed.error_message
    assert json.loads(failed.config_snapshot) == {
        "raw_data_dir": invalid_dir,
        "processed_data_dir": settings.processed_data_dir,
        "warehouse_target": "local",
        "warehouse_schema": settings.warehouse_schema,
        "cloud_database": None,
        "reject_threshold": 0.05,
        "batch_size": 5000,
    }


def test_cloud_target_loads_in_batches_and_detects_row_count_mismatch(
    spark, settings, tmp_path
):
    delivery = Delivery()
    for i in range(4):
        delivery.add(COSTS, cost_id=f"extra {i}")
    delivery.write(tmp_path / "raw")
    settings = replace(settings, warehouse_target="Cloud", batch_size=2)
    run = LoadRun(spark, settings)
    warehouse = open_warehouse(spark, settings)
    run.load_into(warehouse)

    (parquet_file,) = (Path(settings.warehouse_dir) / "fact_project_costs").glob(
        "*.parquet"
    )
    row_groups = pq.read_metadata(parquet_file).to_dict()["row_groups"]
    assert [row_group["num_rows"] for row_group in row_groups] == [2, 2, 1]
    assert warehouse.schema.read("vw_budget_vs_actual").first().actual_cost_myr == 5500
    assert warehouse.runs.history().first().status == "SUCCESS"

    spark.sql(f"TRUNCATE TABLE {warehouse.schema.qualify('fact_project_costs')}")
    with pytest.raises(
        ReconciliationError, match="fact_project_costs holds 0 rows, but 5"
    ):
        warehouse.reconcile(run.star.tables)


def test_skip_load_does_not_create_warehouse(spark, settings, tmp_path):
    Delivery().write(tmp_path / "raw")
    run_load(spark, replace(settings, skip_load=True))
    assert ExportStore(spark, settings.processed_data_dir).report().first().passed
    assert not Path(settings.warehouse_dir).exists()
    assert not spark.catalog.databaseExists(settings.warehouse_schema)


def test_run_log_failure_does_not_mask_original_error(spark, settings, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    warehouse = open_warehouse(spark, settings)
    monkeypatch.setattr(warehouse.runs, "close_failed", raise_disk_full)
    with pytest.raises(MissingSourceError) as exc_info:
        LoadRun(spark, settings).load_into(warehouse)
    assert len(exc_info.value.sources) == 10
    assert "disk full" in exc_info.value.__notes__[0]


@pytest.mark.parametrize("target", ["local", "cloud"])
def test_rejects_incomplete_star_schema(spark, settings, target):
    warehouse = open_warehouse(spark, replace(settings, warehouse_target=target))
    with pytest.raises(ValueError, match="lacks: dim_project, dim_site$"):
        warehouse.load(dict.fromkeys(table.name for table in TABLES[2:]))


@pytest.mark.parametrize(
    "name", ["dw; DROP SCHEMA x", "a.b", "1st", "", "dw\n", "étage"]
)
def test_rejects_unsafe_schema_name(spark, name):
    with pytest.raises(ValueError, match="plain SQL identifier"):
        CatalogSchema(spark, name)


@pytest.mark.parametrize(
    "changes",
    [{"warehouse_target": "moon"}, {"source_format": "xls"}, {"warehouse_dir": None}],
)
def test_rejects_invalid_settings(settings, changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        replace(settings, **changes)


def test_run_log_does_not_persist_credentials(spark, awkward_dir):
    warehouse = SandboxWarehouse(spark).warehouse
    warehouse.create()
    warehouse.runs.record(spark.read.parquet(f"{awkward_dir}/run_events.parquet"))
    stored_runs = pq.read_table(local(f"{warehouse.store.root}/runs"))
    assert "made-up" not in str(stored_runs.to_pylist())
    snapshots = stored_runs["config_snapshot"].drop_null().to_pylist()
    assert {len(json.loads(snapshot)) for snapshot in snapshots} == {7}


def test_reload_replaces_every_table(spark, awkward_dir, earlier_dir):
    expected = [
        (
            t.name,
            *(
                run_reference_query(data_dir, t.name).num_rows
                for data_dir in (earlier_dir, awkward_dir)
            ),
        )
        for t in TABLES
    ]
    assert_rows_equal(warehouse_reload(spark, awkward_dir).collect(), expected)


def test_change_feed_ignores_duplicates_and_surrogate_key_renumbering(spark, tmp_path):
    at_cutoff = {"received_at": MID_YEAR_CLOSE}
    delivery = (
        Delivery()
        .change(COSTS, material_id=None)
        .add(PROJECTS, **at_cutoff, project_id="P0")
        .add(MATERIALS, **at_cutoff, material_id=None)
        .add(
            SITES,
            **at_cutoff,
            site_name="yard",
            latitude=None,
            site_area_hectares=4.501,
        )
        .add(PROGRESS, **at_cutoff, report_date="2025-01-05")
        .add(PROGRESS, **at_cutoff)
        .add(USAGE, **at_cutoff, operating_hours=25.0)
    )
    warehouse_change_feed(
        spark, delivery.write(tmp_path), output_dir=str(tmp_path / "feed")
    )
    assert to_sorted_tuples(pq.read_table(tmp_path / "feed")) == [
        ("dim_date", None, date(2025, 1, 5), "insert", None, None, 20250105),
        ("dim_material", None, None, "insert", None, None, 2),
        ("dim_project", "P0", None, "insert", None, None, 1),
        ("dim_site", "S1", None, "update", "site_name,latitude", 1, 1),
        ("fact_equipment_usage", "U1", None, "delete", None, 1, None),
        ("fact_project_costs", "K1", None, "update", "material_key", 1, 1),
        ("fact_project_progress", "P1", date(2025, 1, 5), "insert", None, None, 1),
    ]


def test_load_cleans_up_staging_directories(spark, settings, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_staging_dirs = set(checkpoint_dir.glob("stage-*"))
    run_load(
        spark,
        replace(settings, raw_data_dir=Delivery().write(tmp_path), skip_load=True),
    )
    assert set(checkpoint_dir.glob("stage-*")) <= existing_staging_dirs


def test_statistics_are_exact_except_for_approx_distinct_counts(spark, small_dir):
    stats_by_column = {
        row[:2]: row[2:] for row in table_statistics(spark, small_dir).collect()
    }
    assert len(stats_by_column) == 99
    for table in TABLES:
        reference_table = run_reference_query(small_dir, table.name)
        for column_name in table.columns:
            column = reference_table[column_name]
            values = set(column.drop_null().to_pylist())
            is_numeric = pa.types.is_integer(column.type) or pa.types.is_decimal(
                column.type
            )
            min_max = (
                (float(min(values)), float(max(values))) if is_numeric else (None, None)
            )
            *exact_stats, approx_distinct_count = stats_by_column[
                table.name, column_name
            ]
            assert exact_stats == [
                reference_table.num_rows,
                column.null_count,
                *min_max,
            ]
            assert abs(approx_distinct_count - len(values)) <= max(2, 0.2 * len(values))
