"""Atomic commits across multiple tables.

Spark commits one table at a time. To update several atomically, a job writes them to new folders
and then publishes a single small manifest that lists the active folders::

    <root>/data/<version>-<attempt>/<table>/             immutable once written
    <root>/data/<version>-<attempt>/<table>/part=<n>/    the same, for a partitioned table
    <root>/commits/<version>.json                        published by a single rename

Readers use the latest manifest, so they never see an interrupted job's uncommitted files. Nothing
is ever deleted: readers of older snapshots can finish, and retention is left to the operator
(see ``SnapshotStore.unreferenced_folders``). A store supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sitemart.frames import create_empty_df
from sitemart.storage.files import FileSystem
from sitemart.storage.scratch import COMPACT_CODEC

_PARTITION_COLUMN = "part"


class SnapshotStore:
    """A folder of tables committed atomically. ``schemas`` maps its Parquet tables to their DDL.

    ``partitions`` is the number of hash partitions per partitioned table. It defaults to Spark's
    shuffle partition count, and is fixed once the first partitioned table is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str] | None = None,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)
        self.schemas = dict(schemas or {})
        self.partitions = partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or the empty version 0 before the first commit."""
        return self.at(self._latest_version())

    def at(self, version: int) -> Snapshot:
        """Return the snapshot as of ``version``."""
        return Snapshot(self, version, **self._manifest(version))

    def draft(self, like: Snapshot | None = None) -> SnapshotTransaction:
        """Begin a transaction for the next version, based on ``like`` or the latest snapshot."""
        latest = self.latest()
        return SnapshotTransaction(like or latest, latest.version + 1)

    def unreferenced_folders(self, versions_to_keep: int = 2) -> list[str]:
        """Return the data folders that no retained version references, for an operator to clean up.

        Call this only while no writer is active, since the result includes uncommitted folders.
        """
        latest_version = self._latest_version()
        referenced = {
            folder
            for version in range(
                max(latest_version - versions_to_keep, 0) + 1, latest_version + 1
            )
            for folders in self._manifest(version)["folders"].values()
            for folder in folders
        }

        def list_children(parents: Collection[str]) -> set[str]:
            list_names = self.files.list_names
            return {
                f"{parent}/{name}"
                for parent in parents
                for name in list_names(self.data_path(parent))
            }

        table_folders = list_children(self.files.list_names(f"{self.root}/data"))
        referenced_parents = table_folders & {
            folder.rpartition("/")[0] for folder in referenced
        }
        partitions = {
            folder
            for folder in list_children(referenced_parents)
            if f"/{_PARTITION_COLUMN}=" in folder
        }
        unreferenced = (table_folders - referenced_parents | partitions) - referenced
        return [self.data_path(folder) for folder in sorted(unreferenced)]

    def data_path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def _manifest(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"folders": {}, "properties": {}}
        return json.loads(self.files.read_text(self.manifest_path(version)))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so a few existence checks avoid listing a stream's many commits.
        """

        def is_uncommitted(version: int) -> bool:
            return not self.files.exists(self.manifest_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of a store. DataFrames read from it are unaffected by later commits."""

    store: SnapshotStore
    version: int
    folders: dict[str, list[str]]
    properties: dict[str, Any]

    def paths(self, table: str, partitions: Collection[int] | None = None) -> list[str]:
        """Return the data paths of a table or its selected partitions, oldest first."""
        return [
            self.store.data_path(folder)
            for folder in self.folders.get(table, [])
            if partitions is None or _parse_partition_id(folder) in partitions
        ]

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a Parquet table or its selected partitions. An unwritten table reads as empty."""
        return self._read(table, self.paths(table, partitions))

    def partition(self, key_cols: Sequence[str]) -> Column:
        """Return an expression for a row's partition ID, computed by hashing ``key_cols``."""
        num_partitions = self.properties.get("partitions", self.store.partitions)
        return pmod(xxhash64(*key_cols), lit(num_partitions))

    def folders_per_partition(self, table: str) -> Counter[int]:
        return Counter(map(_parse_partition_id, self.folders.get(table, [])))

    def _read(self, table: str, paths: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        schema = self.store.schemas[table]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )


class SnapshotTransaction(Snapshot):
    """An uncommitted version. It reads its own writes, which others see only after ``commit``."""

    def __init__(self, base: Snapshot, version: int) -> None:
        super().__init__(
            base.store, version, deepcopy(base.folders), deepcopy(base.properties)
        )
        self._attempt = f"{self.version:012d}-{uuid4().hex[:12]}"
        self._writes: Counter[str] = Counter()

    def new_folder(self, table: str) -> str:
        """Point the table at a new folder and return its path for the caller to write to."""
        self.folders[table] = [self._unused_folder(table)]
        return self.paths(table)[0]

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._conformed(table, rows).write.parquet(self.new_folder(table))

    def append(
        self,
        table: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        sort_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``rows`` to the table and return them as stored.

        Rows are hash-partitioned by ``key_cols`` and sorted within partitions by ``sort_cols``.
        """
        self.properties.setdefault("partitions", self.store.partitions)
        folder = self._unused_folder(table)
        (
            self._conformed(table, rows)
            .withColumn(_PARTITION_COLUMN, self.partition(key_cols))
            .hint("rebalance", _PARTITION_COLUMN)
            .sortWithinPartitions(_PARTITION_COLUMN, *sort_cols)
            .write.partitionBy(_PARTITION_COLUMN)
            .parquet(self.store.data_path(folder), compression=COMPACT_CODEC)
        )
        names = sorted(self.store.files.list_names(self.store.data_path(folder)))
        new_folders = [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        self.folders.setdefault(table, []).extend(new_folders)
        return self._read(table, list(map(self.store.data_path, new_folders)))

    def drop_partitions(self, table: str, partitions: Collection[int]) -> None:
        """Drop partitions from the new version. Their files are retained for earlier versions."""
        folders = self.folders.get(table, [])
        self.folders[table] = [
            f for f in folders if _parse_partition_id(f) not in partitions
        ]

    def commit(self, **properties: Any) -> Snapshot:
        """Publish all changes atomically. Fails if another writer has committed this version."""
        manifest = {
            "folders": self.folders,
            "properties": {**self.properties, **properties},
        }
        temp_path = f"{self.store.root}/commits/_{uuid4().hex}.json"
        self.store.files.write_text(temp_path, json.dumps(manifest, indent=2))
        self.store.files.move(temp_path, self.store.manifest_path(self.version))
        return Snapshot(self.store, self.version, **manifest)

    def _unused_folder(self, table: str) -> str:
        self._writes[table] += 1
        suffix = f"-{self._writes[table]}" if self._writes[table] > 1 else ""
        return f"{self._attempt}/{table}{suffix}"

    def _conformed(self, table: str, rows: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.store.schemas[table])
        return rows.selectExpr(*schema.names).to(schema)


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition(f"/{_PARTITION_COLUMN}=")[2])
