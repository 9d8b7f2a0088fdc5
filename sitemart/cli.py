"""Command-line interface: ``python -m sitemart {load,rollback,job} ...``.

Arguments can also be read from a file, one per line, by passing ``@path``.
"""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from sitemart.entry_points import discover_entry_points
from sitemart.errors import LoadError
from sitemart.quality.gate import QualitySettings
from sitemart.session import build_session
from sitemart.sinks.jdbc import Database
from sitemart.warehouse.load import (
    SOURCE_FORMATS,
    TARGETS,
    LoadSettings,
    roll_back,
    run_load,
)
from sitemart.warehouse.targets import SnapshotWarehouse

logger = logging.getLogger(__name__)

DATABASE_URL_VARIABLE = "SITEMART_JDBC_URL"
"""Env var for the ``database`` target's JDBC URL. Not a CLI flag, as it may contain a password."""


class JsonLogFormatter(logging.Formatter):
    """Format each log record as a JSON object, with the ``run_id`` of the load that emitted it."""

    def format(self, record: logging.LogRecord) -> str:
        return json.dumps(
            {
                "time": self.formatTime(record, "%Y-%m-%dT%H:%M:%S%z"),
                "level": record.levelname,
                "run_id": getattr(record, "run_id", None),
                "message": super().format(record),
            }
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a batch is rejected."""
    args = vars(_build_parser().parse_args(argv))
    handler = logging.StreamHandler()
    handler.setFormatter(JsonLogFormatter())
    logging.basicConfig(handlers=[handler])
    logging.getLogger("sitemart").setLevel(args.pop("log_level"))
    command = args.pop("command")
    try:
        command(build_session(), **args)
    except LoadError as error:
        logger.error("Refused at the %s check. %s", error.check, error)
        return 1
    return 0


def load(spark: SparkSession, **options) -> None:
    """Load a batch using the given ``LoadSettings`` and ``QualitySettings`` fields."""
    thresholds = {
        f.name: options.pop(f.name)
        for f in fields(QualitySettings)
        if f.name in options
    }
    if DATABASE_URL_VARIABLE in os.environ:
        options["database"] = Database(os.environ[DATABASE_URL_VARIABLE])
    run_load(spark, LoadSettings(**options, quality=QualitySettings(**thresholds)))


def rollback(
    spark: SparkSession, warehouse_dir: str, warehouse_schema: str, batch: int | None
) -> None:
    """Roll the local target back to a previously published batch."""
    roll_back(SnapshotWarehouse(spark, warehouse_dir, warehouse_schema), batch)


def run_job(
    spark: SparkSession, name: str, source_dir: str, output: str | None
) -> None:
    """Run a built-in job and write its result to ``output`` as Parquet, or show the first rows."""
    result_df = discover_entry_points()[name](spark, source_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitemart", fromfile_prefix_chars="@")
    parser.add_argument("--log-level", default="INFO", type=str.upper)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load",
        help="check a delivery and publish it",
        argument_default=argparse.SUPPRESS,
    )
    load_parser.set_defaults(command=load)
    load_parser.add_argument("raw_data_dir", help="folder with the ten sources")
    load_parser.add_argument(
        "processed_data_dir", help="folder for exports and the quality report"
    )
    load_parser.add_argument("--source-format", choices=SOURCE_FORMATS)
    load_parser.add_argument(
        "--split-files",
        action="store_true",
        help="split large CSV files; forbids quoted newlines",
    )
    load_parser.add_argument(
        "--skip-load", action="store_true", help="check and export only"
    )
    load_parser.add_argument(
        "--target", dest="warehouse_target", type=str.lower, choices=TARGETS
    )
    load_parser.add_argument("--warehouse-dir", help="folder of the local target")
    load_parser.add_argument(
        "--warehouse-schema", help="schema of the local or database target"
    )
    load_parser.add_argument(
        "--cloud-database", help="Spark catalog of the cloud target"
    )
    load_parser.add_argument("--cloud-schema", help="schema of the cloud target")
    load_parser.add_argument(
        "--batch-size", type=int, help="rows per chunk for the cloud target"
    )
    quality_group = load_parser.add_argument_group("quality gate")
    for field in fields(QualitySettings):
        quality_group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=float,
            help=f"default {field.default}",
        )

    rollback_parser = subparsers.add_parser(
        "rollback", help="return to a batch that was published before"
    )
    rollback_parser.set_defaults(command=rollback)
    rollback_parser.add_argument("warehouse_dir")
    rollback_parser.add_argument(
        "--warehouse-schema", default=LoadSettings.warehouse_schema
    )
    rollback_parser.add_argument(
        "--batch", type=int, help="default: the one before the live one"
    )

    job_parser = subparsers.add_parser(
        "job", help="run a report, audit or other job on Parquet sources"
    )
    job_parser.set_defaults(command=run_job)
    job_parser.add_argument(
        "name",
        choices=sorted(discover_entry_points()),
        metavar="name",
        help="%(choices)s",
    )
    job_parser.add_argument("source_dir")
    job_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    return parser
