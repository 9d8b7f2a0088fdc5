"""Fact tables partitioned and clustered for common dashboard filters.

Partitioning by month enables partition pruning on date ranges. Within a month, rows are sorted
across files, so readers can use Parquet min/max statistics to skip data when filtering by project.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sitemart.concurrency import for_each
from sitemart.model.spec import Fact
from sitemart.model.star import FACT_COSTS, FACT_INCIDENTS, FACT_PROGRESS, FACT_USAGE
from sitemart.storage.scratch import COMPACT_CODEC
from sitemart.storage.snapshots import SnapshotStore

MONTH_KEY = "month_key"
"""The partition column: the integer ``yyyyMM`` of a row's date."""

# Sorting by a boolean flag first clusters the rows that match a material or reportable filter.
_SORT_ORDER = {
    FACT_PROGRESS: ("project_key", "date_key"),
    FACT_COSTS: ("material_key IS NULL", "project_key", "material_key", "date_key"),
    FACT_USAGE: ("project_key", "date_key"),
    FACT_INCIDENTS: ("reportable", "project_key", "date_key"),
}


class ClusteredFacts:
    """A directory of clustered fact tables that are replaced in a single commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        schemas = {fact.name: f"{fact.schema}, {MONTH_KEY} int" for fact in _SORT_ORDER}
        self.store = SnapshotStore(spark, path, schemas)

    def replace(self, facts: Mapping[Fact, DataFrame]) -> None:
        """Atomically overwrite the given fact tables."""
        draft = self.store.draft()
        paths = {fact: draft.new_folder(fact.name) for fact in facts}
        for_each(self._spark, facts, lambda f: write_clustered(f, facts[f], paths[f]))
        draft.commit()

    def read(
        self, fact: Fact, date_key_range: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read a fact table, optionally filtered to an inclusive range of ``yyyyMMdd`` keys.

        Month partitions outside the range are pruned.
        """
        df = self.store.latest().read(fact.name)
        if date_key_range is None:
            return df
        start_key, end_key = date_key_range
        partition_filter = col(MONTH_KEY).between(start_key // 100, end_key // 100)
        return df.filter(partition_filter & col("date_key").between(start_key, end_key))


def write_clustered(fact: Fact, df: DataFrame, path: str) -> None:
    """Write a fact table to a new directory, partitioned by month and sorted for data skipping."""
    # The primary key comes last so that rows for a single project and day can span several tasks.
    sort_cols = [expr(sql) for sql in (*_SORT_ORDER[fact], fact.key)]
    month = expr("CAST(date_key div 100 AS int)")
    (
        df.repartitionByRange(month, *sort_cols)
        .withColumn(MONTH_KEY, month)
        .sortWithinPartitions(MONTH_KEY, *sort_cols)
        .write.partitionBy(MONTH_KEY)
        .parquet(path, compression=COMPACT_CODEC)
    )
