"""Read typed records from CSV files, resolving columns from each file's header.

Spark applies an explicit CSV schema by position, but senders reorder and add columns. Files are
therefore read as positional string fields and joined to a metadata table holding each file's
column indices and sequence number. That table is never collected to the driver.
"""

import csv
from collections.abc import Iterator, Mapping
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, from_csv
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType

from sitemart.frames import create_empty_df
from sitemart.functions.text import (
    parse_boolean,
    parse_integer,
    parse_number,
    parse_text,
)
from sitemart.model.spec import ORDER_COLUMN, RECEIVED_AT_COLUMN, Source
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import union_all
from sitemart.operators.numbering import (
    ROW_BITS,
    ROW_IN_PARTITION,
    add_global_row_number,
)

FILE_PATH = "file_path"

_PARSERS = {
    StringType(): parse_text,
    DoubleType(): parse_number,
    IntegerType(): parse_integer,
    BooleanType(): parse_boolean,
}

# A position encodes the file and split in its high bits and the row number in its low bits.
_MAX_SPLITS = 2 ** (63 - ROW_BITS)

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def read_csv_sources(
    spark: SparkSession, locations: Mapping[Source, str], *, split_files: bool = False
) -> dict[Source, DataFrame]:
    """Read each source from its file, directory or glob into its declared columns.

    Extra fields are ignored regardless of name. Missing columns, missing-value tokens and
    malformed numbers become null, and strings are never trimmed. Every record also gets a
    ``file_path`` and a ``src_order``, which sorts by file path and then by position in the file.

    Quoted fields may contain line breaks, so each file is read by one task. ``split_files`` reads
    large files in parallel instead, and fails on any line with an unclosed quote.
    """
    if not locations:
        return {}
    headers = add_global_row_number(
        _read_headers(spark, locations), ["source_name", FILE_PATH], "file_no"
    )
    summary = summarize(
        headers, ["source_name"], width="max(width)", last_file="max(file_no)"
    )
    stats_by_source = {name: stats for name, *stats in summary.collect()}

    def read_source(source: Source) -> DataFrame:
        if source.name not in stats_by_source:
            return create_empty_source_df(spark, source)
        width, max_file_no = stats_by_source[source.name]
        read_records = (
            _read_splittable_records if split_files else _read_multiline_records
        )
        source_headers = headers.filter(col("source_name") == source.name)
        records = read_records(spark, locations[source], width).join(
            source_headers, FILE_PATH
        )
        raw_cols = (
            f"get(fields, places[{i}]) AS {name}"
            for i, name in enumerate(source.columns)
        )
        position = _position(_MAX_SPLITS // (max_file_no + 1))
        typed_cols = (
            f"{_PARSERS[f.raw_type](f.name)} AS {f.name}" for f in source.fields
        )
        return records.selectExpr(position, *raw_cols, FILE_PATH).selectExpr(
            ORDER_COLUMN, *typed_cols, FILE_PATH
        )

    return {source: read_source(source) for source in locations}


def create_empty_source_df(spark: SparkSession, source: Source) -> DataFrame:
    """Create an empty DataFrame with the schema ``read_csv_sources`` returns for ``source``."""
    return create_empty_df(spark, f"{source.raw_schema}, {FILE_PATH} string").drop(
        RECEIVED_AT_COLUMN
    )


def _read_headers(spark: SparkSession, locations: Mapping[Source, str]) -> DataFrame:
    """Read each file's column count (``width``) and declared column indices (``places``).

    The DataFrame API cannot stop reading a file early, so each file's first split gets its own
    partition and ``mapPartitions`` consumes only the first record.
    """
    schema_cols = {source.name: source.columns for source in locations}

    def parse_header(lines: Iterator[Row]) -> list[tuple]:
        for source_name, path, text in lines:
            header = next(
                csv.reader(chain([f"{text}\n"], (f"{line.value}\n" for line in lines)))
            )
            indices = [
                header.index(name) if name in header else -1
                for name in schema_cols[source_name]
            ]
            return [(source_name, path, len(header), indices)]
        return []

    reader = _create_single_split_session(spark).read
    lines = union_all(
        reader.text(path, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0 AND value <> ''")
        .selectExpr(f"'{source.name}' AS source_name", "_metadata.file_path", "value")
        for source, path in locations.items()
    )
    schema = f"source_name string, {FILE_PATH} string, width int, places array<int>"
    # distinct() adds a shuffle so row numbering, which samples its input, does not read files twice.
    return spark.createDataFrame(
        lines.rdd.mapPartitions(parse_header), schema
    ).distinct()


def _create_single_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same storage settings that reads one file split per partition."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark."):
            session.conf.set(key, value)
    split_size = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_size)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _read_multiline_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    records = spark.read.csv(
        path,
        _build_string_schema(width),
        header=True,
        escape='"',
        multiLine=True,
        recursiveFileLookup=True,
    )
    return _select_with_file_position(records, "array(*)")


def _read_splittable_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read whole lines using a noncharacter delimiter and parse them, failing on unclosed quotes."""
    lines = spark.read.csv(
        path, "line string", "￿", header=True, quote="", recursiveFileLookup=True
    )
    error_expr = "raise_error('A quoted field spans lines in ' || _metadata.file_path)"
    valid_line = expr(
        f"if(line RLIKE r'{_UNCLOSED_QUOTE_PATTERN}', {error_expr}, line)"
    )
    parsed = lines.withColumn(
        "record", from_csv(valid_line, _build_string_schema(width), {"escape": '"'})
    )
    return _select_with_file_position(parsed, "array(record.*)")


def _build_string_schema(width: int) -> str:
    return ", ".join(f"field_{i} string" for i in range(width))


def _select_with_file_position(df: DataFrame, fields_expr: str) -> DataFrame:
    return df.selectExpr(
        f"{fields_expr} AS fields",
        f"_metadata.file_path AS {FILE_PATH}",
        "_metadata.file_block_start / _metadata.file_size AS split_start",
        "(_metadata.file_block_start + _metadata.file_block_length) / _metadata.file_size"
        " AS split_end",
        f"{ROW_IN_PARTITION} AS row",
    )


def _position(slots_per_file: int) -> str:
    """Return SQL that packs file, split and row into one integer sort key, without a shuffle.

    The row ID alone is not enough, because Spark assigns splits to tasks by size. Each file is
    divided into ``slots_per_file`` slots, and a split uses the slot containing its start offset.
    """
    slot = f"floor(split_start * {slots_per_file})"
    is_unique_slot = f"split_end = 1 OR {slot} < floor(split_end * {slots_per_file})"
    error_expr = "raise_error('Too many splits to order; raise spark.sql.files.maxPartitionBytes')"
    split_id = (
        f"file_no * {slots_per_file} + if({is_unique_slot}, {slot}, {error_expr})"
    )
    return f"shiftleft({split_id}, {ROW_BITS}) + row AS {ORDER_COLUMN}"
