"""CSV writer and reader configured for lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Spark reads both an empty field and "" as null unless nullValue is overridden, so use a Unicode
# noncharacter, which should never appear in real text.
_UNUSED_NULL_MARKER = "￿"


def write_csv(df: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Write CSV files to a new directory, with headers, ISO dates and quotes escaped by doubling.

    Nulls become empty fields and empty strings become ``""``. An empty DataFrame still produces a
    header. With ``gzip``, the files end in ``.csv.gz`` and are decompressed automatically on read.
    """
    writer = df.write.options(**_GZIP_OPTIONS) if gzip else df.write
    writer.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read ``write_csv`` output. Without a schema, columns are strings named from the header."""
    return spark.read.csv(
        path, schema, multiLine=True, nullValue=_UNUSED_NULL_MARKER, **_CSV_OPTIONS
    )
