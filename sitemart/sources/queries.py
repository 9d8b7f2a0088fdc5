"""Entry points that restore the CSV deliveries archived in ``source_dir`` and read them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sitemart.errors import MissingSourceError
from sitemart.frames import create_literal_df
from sitemart.model.sources import COSTS, SOURCES
from sitemart.model.spec import ORDER_COLUMN, Source
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import union_all
from sitemart.plans.cleaning import REJECTED, clean
from sitemart.sources.archive import restore_archive
from sitemart.sources.layout import locate_sources

logger = logging.getLogger(__name__)


def csv_source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return record, null and distinct counts for each declared column of each delivered source."""
    deliveries = restore_archive(spark, source_dir)
    sources_by_delivery = deliveries.contents()
    for delivery_no in sources_by_delivery:
        try:
            locate_sources(spark, deliveries.folder(delivery_no), "csv")
        except MissingSourceError as error:
            logger.warning("Delivery %d is incomplete. %s", delivery_no, error)

    group_cols = ["delivery_no", "source_name", "column_name"]
    unpivoted_df = union_all(
        _unpivot_records(source, df)
        for source, df in deliveries.records(*SOURCES).items()
    )
    value_counts_df = summarize(
        unpivoted_df, [*group_cols, "value"], records="count(*)"
    )
    declared_columns_df = create_literal_df(
        spark,
        [
            (delivery_no, source.name, name, 0)
            for delivery_no, sources in sources_by_delivery.items()
            for source in sources
            for name in source.columns
        ],
        "delivery_no int, source_name string, column_name string, records bigint",
    )
    return summarize(
        union_all([value_counts_df, declared_columns_df]),
        group_cols,
        record_count="sum(records)",
        null_count="sum(records) FILTER (WHERE value IS NULL)",
        distinct_count="count(value)",
    )


def csv_cost_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest typed record for each cost in each delivery, with its version count."""
    deliveries = restore_archive(spark, source_dir, only=[COSTS])
    cleaned_df = clean(
        deliveries.in_archived_order(COSTS, deliveries.records(COSTS)[COSTS]), COSTS
    )
    attribute_cols = [name for name in COSTS.columns if name not in COSTS.record_key]
    latest_df = summarize(
        cleaned_df,
        ["delivery_no", *COSTS.record_key],
        last=f"max_by(struct({', '.join(attribute_cols)}), {ORDER_COLUMN})",
        version_count="count(*)",
        is_valid=f"NOT max_by({REJECTED}, {ORDER_COLUMN})",
    )
    return latest_df.select(
        "delivery_no", *COSTS.record_key, "last.*", "version_count", "is_valid"
    )


def _unpivot_records(source: Source, df: DataFrame) -> DataFrame:
    """Unpivot to one row per record and column, casting each typed value to a string.

    Adding 0 normalizes -0.0 to 0.0.
    """
    stack_args = ", ".join(
        f"'{field.name}', CAST({field.name}{' + 0' if field.is_decimal else ''} AS string)"
        for field in source.fields
    )
    return df.selectExpr(
        "delivery_no",
        f"'{source.name}' AS source_name",
        f"stack({len(source.fields)}, {stack_args}) AS (column_name, value)",
    )
