"""An input batch of the ten sources, with access to each cleaning stage."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitemart.functions.dates import utc_date
from sitemart.model.spec import ORDER_COLUMN, RECEIVED_AT_COLUMN, Source
from sitemart.operators.dedup import get_latest_per_key
from sitemart.plans.cleaning import (
    apply_load_transforms,
    clean,
    filter_quarantined_rows,
    filter_valid_rows,
)
from sitemart.sources.csv_files import read_csv_sources
from sitemart.sources.layout import locate_sources
from sitemart.sources.parquet import read_source


class Batch:
    """Lazy plans over a set of sources. A source is opened only if a plan needs it.

    ``stored`` indicates that the sources are tables with persisted row positions, so scans are
    deterministic. Otherwise, a source is materialized before any step that needs repeatable scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_reader: Callable[[Source], DataFrame],
        stored: bool = False,
    ) -> None:
        self.spark, self.stored = spark, stored
        self._raw = cache(source_reader)
        self._cleaned = cache(lambda source: clean(self._raw(source), source))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, source_dfs: Mapping[Source, DataFrame]
    ) -> Batch:
        """Create a batch from DataFrames that have the source columns and ``src_order``."""
        return cls(spark, source_dfs.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, source_dir: str) -> Batch:
        """Create a batch from the ``<source>.parquet`` files or directories in ``source_dir``."""
        return cls(spark, partial(read_source, spark, source_dir), stored=True)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, source_dir: str, *, split_files: bool = False
    ) -> Batch:
        """Create a batch from ``<source>.csv`` files or directories. All ten are required."""
        locations = locate_sources(spark, source_dir, "csv")
        return cls.from_frames(
            spark, read_csv_sources(spark, locations, split_files=split_files)
        )

    def landed_before(self, cutoff: datetime) -> Batch:
        """Return a batch of rows received before ``cutoff``, deduplicated and keyed separately."""
        is_before_cutoff = col(RECEIVED_AT_COLUMN) < cutoff
        return Batch(
            self.spark,
            lambda source: self.raw(source).filter(is_before_cutoff),
            self.stored,
        )

    def last_landing_day(self, source: Source) -> date | None:
        """Return the source's latest arrival date in UTC, or None if the source is empty."""
        return (
            self.raw(source)
            .selectExpr(utc_date(f"max({RECEIVED_AT_COLUMN})"))
            .first()[0]
        )

    def raw(self, source: Source) -> DataFrame:
        """Return all input rows, unmodified."""
        return self._raw(source)

    def cleaned(self, source: Source) -> DataFrame:
        """Return all rows with dates parsed, defaults filled and a ``rejected`` flag."""
        return self._cleaned(source)

    def last_rows(self, source: Source) -> DataFrame:
        """Return the latest cleaned row for each record key, whether valid or not."""
        return get_latest_per_key(self.cleaned(source), source.record_key, ORDER_COLUMN)

    def rejects(self, source: Source) -> DataFrame:
        """Return the deduplicated rows that are quarantined, with the reject reason."""
        return filter_quarantined_rows(self.last_rows(source), source)

    def kept(self, source: Source) -> DataFrame:
        """Return the deduplicated rows that are valid, before numeric rounding."""
        return filter_valid_rows(self.last_rows(source))

    def loaded(self, source: Source) -> DataFrame:
        """Return the kept rows with warehouse values and natural keys, for use in reports."""
        return apply_load_transforms(self.kept(source), source)

    def ids(self, source: Source) -> DataFrame:
        """Return the distinct natural keys of a master source."""
        return self.raw(source).select(*source.record_key).distinct()


def read_loaded_sources(
    spark: SparkSession, source_dir: str, *sources: Source
) -> list[DataFrame]:
    """Return ``Batch.loaded`` for each of the given Parquet sources, in argument order."""
    batch = Batch.from_parquet(spark, source_dir)
    return [batch.loaded(source) for source in sources]
