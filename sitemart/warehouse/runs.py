"""The history of load runs.

Parquet does not support updates, so each run appends a start event and an end event, and a view
aggregates the events into one current row per run.
"""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitemart.frames import create_literal_df
from sitemart.functions.dates import month_start, utc_date
from sitemart.functions.metrics import reject_ratio
from sitemart.functions.numbers import ratio
from sitemart.functions.text import parse_json
from sitemart.operators.aggregate import summarize
from sitemart.operators.numbering import median_per_key
from sitemart.sources.parquet import RUN_EVENT_SCHEMA
from sitemart.warehouse.catalog import CatalogSchema

logger = logging.getLogger(__name__)

MAX_ERROR_LENGTH = 2_000

SNAPSHOT_SCHEMA = (
    "raw_data_dir string, processed_data_dir string, warehouse_target string, "
    "warehouse_schema string, cloud_database string, reject_threshold double, batch_size int"
)

EVENT_TABLE = "etl_run_event"
_HISTORY_VIEW = "etl_run"

_STORED_EVENT_SCHEMA = RUN_EVENT_SCHEMA.replace("settings_json", "config_snapshot")

_DURATION_SECONDS_SQL = "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6"

# Structs compare field by field, so each min or max returns fields from a single event.
_HISTORY_SQL = f"""
    WITH runs AS (
      SELECT run_id,
             min(struct(event_time, event_id, config_snapshot))
               FILTER (WHERE status = 'RUNNING') AS opened,
             max(struct(event_time, event_id, status))
               FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS closed,
             max(struct(event_time, event_id, source_rows, rejected_rows))
               FILTER (WHERE status = 'SUCCESS') AS succeeded,
             max(struct(event_time, event_id, error_message))
               FILTER (WHERE status = 'FAILED') AS failed
      FROM {{events}}
      GROUP BY run_id
    )
    SELECT run_id,
           coalesce(closed.status, 'RUNNING') AS status,
           opened.event_time AS started_at,
           closed.event_time AS ended_at,
           succeeded.source_rows,
           try_subtract(succeeded.source_rows, succeeded.rejected_rows) AS accepted_rows,
           succeeded.rejected_rows,
           {reject_ratio("succeeded.rejected_rows", "succeeded.source_rows")} AS reject_ratio,
           failed.error_message,
           opened.config_snapshot
    FROM runs
    WHERE opened IS NOT NULL
"""


class RunLedger(ABC):
    """Base class for an append-only log of run events."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def record(self, events: DataFrame) -> None:
        """Sanitize run events and append them to the ledger."""
        self._store(sanitize_events(events))

    def open_run(self, run_id: str, settings: Mapping[str, Any]) -> None:
        self._record_one(run_id, "RUNNING", settings_json=json.dumps(settings))

    def close_succeeded(
        self,
        run_id: str,
        source_rows: int | None = None,
        rejected_rows: int | None = None,
    ) -> None:
        self._record_one(
            run_id, "SUCCESS", source_rows=source_rows, rejected_rows=rejected_rows
        )

    def close_failed(self, run_id: str, error_message: str) -> None:
        self._record_one(run_id, "FAILED", error_message=error_message)

    @contextmanager
    def failing_on_error(self, run_id: str) -> Iterator[None]:
        """Mark the run as failed if the block raises. Ledger errors never mask that exception."""
        try:
            yield
        except Exception as error:
            logger.error("The run failed. %s", error, extra={"run_id": run_id})
            try:
                self.close_failed(run_id, str(error))
            except Exception as ledger_error:
                error.add_note(
                    f"The run history could not record this failure: {ledger_error}"
                )
            raise

    @contextmanager
    def recording(self, settings: Mapping[str, Any]) -> Iterator[dict[str, int]]:
        """Record a block as one run, yielding a dict for the row counts to store on success."""
        run_id, counts = str(uuid4()), {}
        self.open_run(run_id, settings)
        with self.failing_on_error(run_id):
            yield counts
        self.close_succeeded(run_id, **counts)

    def history(self) -> DataFrame:
        """Return one row with the current state of each started run."""
        return self._spark.sql(_HISTORY_SQL, events=self._stored())

    @abstractmethod
    def _store(self, events: DataFrame) -> None:
        """Append sanitized events."""

    @abstractmethod
    def _stored(self) -> DataFrame:
        """Read all stored events."""

    def _record_one(self, run_id: str, status: str, **details: Any) -> None:
        event = {
            "event_id": time.time_ns(),
            "run_id": run_id,
            "status": status,
            "event_time": datetime.now(UTC),
            **details,
        }
        row = [event.get(name) for name in StructType.fromDDL(RUN_EVENT_SCHEMA).names]
        self.record(create_literal_df(self._spark, [row], RUN_EVENT_SCHEMA))


class CatalogLedger(RunLedger):
    """A ledger backed by a warehouse schema's ``etl_run_event`` table and ``etl_run`` view."""

    def __init__(self, schema: CatalogSchema) -> None:
        super().__init__(schema.spark)
        self._schema = schema
        self._events = schema.qualify(EVENT_TABLE)

    def create(self, location: str | None = None) -> None:
        """Create the event table and history view, preserving any existing events."""
        self._schema.create_table(EVENT_TABLE, _STORED_EVENT_SCHEMA, location)
        self._schema.replace_view(
            _HISTORY_VIEW, _HISTORY_SQL.format(events=self._events)
        )

    def _store(self, events: DataFrame) -> None:
        events.write.insertInto(self._events)

    def _stored(self) -> DataFrame:
        return self._spark.table(self._events)


class FolderLedger(RunLedger):
    """A ledger backed by a directory of Parquet files, for jobs that do not need a catalog."""

    def __init__(self, spark: SparkSession, events_dir: str) -> None:
        super().__init__(spark)
        self._folder = events_dir

    def _store(self, events: DataFrame) -> None:
        events.write.parquet(self._folder, mode="append")

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_STORED_EVENT_SCHEMA).parquet(self._folder)


def sanitize_events(events: DataFrame) -> DataFrame:
    """Truncate long error messages and keep only allow-listed settings, excluding credentials."""
    return events.selectExpr(
        "*", f"{parse_json('settings_json')} AS settings"
    ).selectExpr(
        "event_id",
        "run_id",
        "status",
        "event_time",
        "source_rows",
        "rejected_rows",
        f"left(error_message, {MAX_ERROR_LENGTH}) AS error_message",
        f"CASE WHEN status = 'RUNNING' THEN {_serialize_settings('settings')} END AS config_snapshot",
    )


def run_history(events: DataFrame) -> DataFrame:
    """Compute the run history from raw events without persisting them."""
    return events.sparkSession.sql(_HISTORY_SQL, events=sanitize_events(events))


def run_settings(history: DataFrame) -> DataFrame:
    """Flatten each run's config snapshot into columns."""
    return _with_parsed_config(history).select("run_id", "config.*")


def monthly_health(history: DataFrame) -> DataFrame:
    """Count outcomes by UTC start month, with row totals and median duration of successful runs."""
    runs = history.selectExpr("*", month_start(utc_date("started_at")))
    source_rows_sql, rejected_rows_sql = (
        f"sum({column}) FILTER (WHERE status = 'SUCCESS')"
        for column in ("source_rows", "rejected_rows")
    )
    monthly_stats = summarize(
        runs,
        ["month_start"],
        succeeded_runs="count_if(status = 'SUCCESS')",
        failed_runs="count_if(status = 'FAILED')",
        unfinished_runs="count_if(status = 'RUNNING')",
        source_rows=source_rows_sql,
        rejected_rows=rejected_rows_sql,
        reject_ratio=ratio(rejected_rows_sql, source_rows_sql),
    )
    durations = runs.filter("status = 'SUCCESS'").selectExpr(
        "month_start", "run_id", f"{_DURATION_SECONDS_SQL} AS seconds"
    )
    medians = median_per_key(
        durations, ["month_start"], "seconds", "run_id", "median_seconds"
    )
    return monthly_stats.join(medians, "month_start", "left")


def unfinished_runs(history: DataFrame) -> DataFrame:
    """Return runs that never finished, with their source directory and target schema."""
    open_runs = history.filter("status = 'RUNNING'")
    return _with_parsed_config(open_runs).select(
        "run_id", "started_at", "config.raw_data_dir", "config.warehouse_schema"
    )


def run_throughput(history: DataFrame) -> DataFrame:
    """Return row counts, duration and rows per second for each successful run."""
    return history.filter("status = 'SUCCESS'").selectExpr(
        "run_id",
        "ended_at",
        "source_rows",
        "accepted_rows",
        "reject_ratio",
        f"{_DURATION_SECONDS_SQL} AS seconds",
        f"{ratio('source_rows', _DURATION_SECONDS_SQL)} AS rows_per_second",
    )


def failure_causes(history: DataFrame) -> DataFrame:
    """Aggregate failed runs by their full stored error message."""
    return summarize(
        history.filter("status = 'FAILED'"),
        ["error_message AS cause"],
        failed_runs="count(*)",
        last_failed_at="max(ended_at)",
    )


def _with_parsed_config(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "*", f"from_json(config_snapshot, '{SNAPSHOT_SCHEMA}') AS config"
    )


def _serialize_settings(settings_col: str) -> str:
    """Build SQL that serializes only the seven allow-listed settings to JSON, including nulls."""

    def get_setting(name: str, data_type: str = "string") -> str:
        return f"try_variant_get({settings_col}, '$.{name}', '{data_type}')"

    target = f"lower({get_setting('warehouse_target')})"
    is_cloud = f"{target} = 'cloud'"
    schema = f"if({is_cloud}, {get_setting('cloud_schema')}, {get_setting('warehouse_schema')})"
    allowed_settings = {
        "raw_data_dir": get_setting("raw_data_dir"),
        "processed_data_dir": get_setting("processed_data_dir"),
        "warehouse_target": target,
        "warehouse_schema": schema,
        "cloud_database": f"if({is_cloud}, {get_setting('cloud_database')}, NULL)",
        "reject_threshold": get_setting("reject_threshold", "double"),
        "batch_size": get_setting("batch_size", "int"),
    }
    fields = ", ".join(f"{sql} AS {name}" for name, sql in allowed_settings.items())
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"
