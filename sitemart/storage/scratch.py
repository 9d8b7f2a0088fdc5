"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitemart.storage.files import FileSystem, TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

COMPACT_CODEC = "zstd"
"""The Parquet compression codec for tables as large as a transaction source."""

_open_stages: ContextVar[list[TemporaryFolder]] = ContextVar("open_stages")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, compression: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, in their own session or in ``reader``.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, the copy is
    columnar and has accurate size statistics, which enables column pruning and broadcast joins.
    It is deleted when the enclosing ``temporary_stages`` block exits, or else on application exit.
    """
    spark = rows.sparkSession
    checkpoint_dir = _get_checkpoint_dir(spark)
    folder = FileSystem(spark, checkpoint_dir).make_temporary_folder(checkpoint_dir)
    _open_stages.get([]).append(folder)
    rows.write.parquet(folder.path, mode="append", compression=compression)
    return (reader or spark).read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporary_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data materialized inside the block when the block exits.

    Yields a function that materializes in the outer scope, for results needed after the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    folders: list[TemporaryFolder] = []
    token = _open_stages.set(folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _open_stages.reset(token)
        for folder in folders:
            folder.release()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitemart-"))
    return sc.getCheckpointDir()
