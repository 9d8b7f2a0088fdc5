"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sitemart.session import setting
from sitemart.storage.scratch import materialize

CHUNK_BYTES = 1 << 20
"""Bytes of text a task processes at a time, which bounds the size of intermediate arrays."""

_ROW_OVERHEAD = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in rows.columns if name.lower() not in excluded]


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(column(name).cast("binary"), lit(b""))


def iter_text_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about ``size`` bytes, without splitting any text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // size, prepend=-1)
    )
    for start, stop in pairwise([*chunk_starts.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop].to_pylist()


def add_columns(
    rows: DataFrame,
    compute: Callable[..., Mapping[str, Sequence]],
    schema: str,
    text: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns of ``schema`` to every row, replacing any with the same names.

    ``compute`` receives one chunk of the ``text`` column at a time, as a list of bytes with nulls
    replaced by empty bytes, followed by an Arrow array for each of ``extra_cols``. It returns a
    mapping from column name to values.
    """
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice, texts in iter_text_chunks(text_array):
                values = compute(texts, *(array[row_slice] for array in extra_arrays))
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result = arrow_udf(process_batches, schema)(to_utf8_bytes(text), *extra_cols)
    # Unpack with a generator expression (inline) so a later filter does not re-evaluate the UDF.
    return rows.select(
        *columns_except(rows, (f.name for f in fields)), inline(F.array(result))
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint folder and delete the upstream shuffle files.

    Spark otherwise keeps shuffle files until they are garbage collected, so a multi-step job would
    need disk space for all its shuffles at once.
    """
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(rows, compression="zstd")
