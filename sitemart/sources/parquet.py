"""Readers for Parquet inputs, each stored as a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sitemart.model.spec import Source

LINE_ARCHIVE_SCHEMA = "src_order bigint, delivery_no int, source_name string, file_no int, line_text string"
RUN_EVENT_SCHEMA = (
    "event_id bigint, run_id string, status string, event_time timestamp, source_rows bigint, "
    "rejected_rows bigint, error_message string, settings_json string"
)


def read_source(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read one of the ten sources with its raw schema."""
    return spark.read.schema(source.raw_schema).parquet(
        f"{folder}/{source.name}.parquet"
    )


def read_line_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of past CSV deliveries, with one row per line of text."""
    return spark.read.schema(LINE_ARCHIVE_SCHEMA).parquet(f"{folder}/csv_lines.parquet")


def read_run_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events logged by load runs, including their unredacted settings."""
    return spark.read.schema(RUN_EVENT_SCHEMA).parquet(f"{folder}/run_events.parquet")
