"""Restore CSV deliveries from the line archive for inspection or reprocessing.

Each file is written, read and line-numbered by a single task, just as its sender wrote it from a
single process. Work is parallelized across files.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, row_number

from sitemart.model.sources import SOURCES
from sitemart.model.spec import ORDER_COLUMN, Source
from sitemart.sources.csv_files import (
    FILE_PATH,
    create_empty_source_df,
    read_csv_sources,
)
from sitemart.sources.parquet import read_line_archive
from sitemart.storage.files import FileSystem
from sitemart.storage.scratch import create_scratch_dir

_FILE_KEY = ["delivery_no", "source_name", "file_no"]
_SOURCE_FILE_KEY = ["delivery_no", "file_no"]


@dataclass(frozen=True)
class Deliveries:
    """Archived ``lines`` restored to ``<root>/delivery_no=<n>/source_name=<name>/file_no=<n>``."""

    lines: DataFrame
    root: str

    def folder(self, delivery_no: int) -> str:
        return f"{self.root}/delivery_no={delivery_no}"

    def contents(self) -> dict[int, list[Source]]:
        """Map each delivery number, in ascending order, to the sources it has files for."""
        fs = FileSystem(self.lines.sparkSession, self.root)

        def list_partitions(path: str) -> list[str]:
            return [
                name.partition("=")[2] for name in fs.list_names(path) if "=" in name
            ]

        def list_sources(delivery_no: int) -> list[Source]:
            source_names = list_partitions(self.folder(delivery_no))
            return [source for source in SOURCES if source.name in source_names]

        return {
            n: list_sources(n) for n in sorted(map(int, list_partitions(self.root)))
        }

    def only(self, delivery_no: int) -> "Deliveries":
        """Return a copy with ``lines`` filtered to one delivery; the files are not filtered."""
        return Deliveries(
            self.lines.filter(col("delivery_no") == delivery_no), self.root
        )

    def records(self, *sources: Source) -> dict[Source, DataFrame]:
        """Read each source's typed records across all deliveries, tagged with ``delivery_no``."""
        spark = self.lines.sparkSession
        delivered = {
            source for source_list in self.contents().values() for source in source_list
        }
        locations = {
            s: f"{self.root}/*/source_name={s.name}" for s in sources if s in delivered
        }
        dfs = read_csv_sources(spark, locations)
        return {
            s: _add_file_key(dfs[s] if s in dfs else create_empty_source_df(spark, s))
            for s in sources
        }

    def in_archived_order(self, source: Source, records: DataFrame) -> DataFrame:
        """Replace each restored record's ``src_order`` with the value from its archived line.

        The orders match within a file, but the archive may interleave lines from different files.
        """
        lines = self.lines.filter(col("source_name") == source.name).filter(
            "line_text <> ''"
        )
        archived = lines.select(
            *_SOURCE_FILE_KEY, ORDER_COLUMN, _line_number_in_file().alias("line_no")
        )
        numbered = (
            _add_file_key(records)
            .withColumn("line_no", _line_number_in_file() + 1)
            .drop(ORDER_COLUMN)
        )
        return numbered.join(archived, [*_SOURCE_FILE_KEY, "line_no"], "left").drop(
            "line_no"
        )


def restore_archive(
    spark: SparkSession, archive_dir: str, only: Sequence[Source] | None = None
) -> Deliveries:
    """Restore archived deliveries to a scratch directory; ``only`` limits the sources restored."""
    lines = read_line_archive(spark, archive_dir)
    selected_lines = lines if only is None else lines.filter(_source_filter(only))
    return restore_deliveries(selected_lines, create_scratch_dir(spark, "deliveries"))


def restore_deliveries(lines: DataFrame, root: str) -> Deliveries:
    """Write the ten sources' archived lines, unchanged and in order, to the new directory ``root``.

    Null lines are written as empty lines. A delivery with only unknown sources still gets a
    directory.
    """
    unknown = (
        lines.filter(~_source_filter(SOURCES))
        .groupBy("delivery_no")
        .agg(F.min(ORDER_COLUMN).alias(ORDER_COLUMN))
    )
    placeholders = unknown.withColumns(
        {"source_name": lit("ignored"), "file_no": lit(0)}
    )
    (
        lines.filter(_source_filter(SOURCES))
        .unionByName(placeholders, allowMissingColumns=True)
        .repartition(*_FILE_KEY)
        .sortWithinPartitions(*_FILE_KEY, ORDER_COLUMN)
        .select(*_FILE_KEY, "line_text")
        .write.partitionBy(*_FILE_KEY)
        .option("maxRecordsPerFile", 0)
        .text(root)
    )
    return Deliveries(lines, root)


def _source_filter(sources: Sequence[Source]) -> Column:
    return col("source_name").isin([source.name for source in sources])


def _add_file_key(records: DataFrame) -> DataFrame:
    key_cols = {
        name: regexp_extract(FILE_PATH, f".*/{name}=(.+?)/", 1).cast("int")
        for name in _SOURCE_FILE_KEY
    }
    return records.withColumns(key_cols)


def _line_number_in_file() -> Column:
    return row_number().over(
        Window.partitionBy(*_SOURCE_FILE_KEY).orderBy(ORDER_COLUMN)
    )
