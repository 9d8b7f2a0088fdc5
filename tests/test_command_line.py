"""End-to-end CLI tests, from a small CSV batch to the warehouse."""

import json
import logging
from decimal import Decimal

import pytest

from sitemart import cli
from sitemart.model.sources import COSTS
from sitemart.operators.aggregate import count_rows
from sitemart.warehouse.targets import SnapshotWarehouse
from tests.comparison import assert_tables_equal, run_reference_query, to_sorted_tuples
from tests.one_row_batch import Delivery


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_loads_csv_batch_with_options_from_file(spark, run, tmp_path):
    raw_dir = (
        Delivery()
        .add(COSTS, cost_id="K2", actual_cost_myr=-1.0)
        .write_csv(tmp_path / "raw")
    )
    args_file = tmp_path / "load.args"
    args_file.write_text(
        f"--warehouse-dir={tmp_path / 'dw'}\n--warehouse-schema=delivered_dw\n"
    )
    assert (
        run(
            "load",
            raw_dir,
            tmp_path / "exports",
            f"@{args_file}",
            "--reject-threshold",
            0.1,
        )
        == 0
    )

    warehouse = SnapshotWarehouse(spark, str(tmp_path / "dw"), "delivered_dw")
    history_df = warehouse.runs.history().select(
        "status", "source_rows", "rejected_rows", "reject_ratio"
    )
    assert to_sorted_tuples(history_df) == [("SUCCESS", 11, 1, Decimal("0.090909"))]
    assert sum(count_rows(warehouse.tables()).values()) == 11


def test_rejected_batch_exits_with_error_and_logs_run_id(run, tmp_path, caplog):
    options = "--warehouse-dir", tmp_path / "dw", "--warehouse-schema", "refusing_dw"
    assert run("load", tmp_path / "nothing", tmp_path / "exports", *options) == 1
    error_record = next(
        record for record in caplog.records if record.levelno == logging.ERROR
    )
    log_entry = json.loads(cli.JsonLogFormatter().format(error_record))
    assert len(log_entry["run_id"]) == 36 and "safety_incidents" in log_entry["message"]


def test_job_command_output_matches_reference(spark, run, awkward_dir, tmp_path):
    assert (
        run("job", "reportable_trend", awkward_dir, "--output", tmp_path / "trend") == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "trend"))
    assert_tables_equal(output_df, run_reference_query(awkward_dir, "reportable_trend"))
