"""Row-level transformations that prepare raw rows for loading.

They are plain projections and filters, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sitemart.functions.dates import date_key, parse_date
from sitemart.functions.numbers import to_decimal, nan_to_null
from sitemart.functions.text import literal
from sitemart.model.spec import ORDER_COLUMN, Field, Source

REJECTED = "rejected"
REJECT_REASON = "reject_reason"


def clean(raw_df: DataFrame, source: Source) -> DataFrame:
    """Parse dates, fill defaults, convert NaN to null and flag invalid rows as ``rejected``.

    Rows are flagged rather than dropped, because an invalid correction must still supersede the
    earlier valid row during deduplication. Columns that the source does not declare pass through.
    """
    clean_exprs = {
        field.name: f"{_cleaned(field)} AS {field.name}" for field in source.fields
    }
    reject_conditions = (
        source.quarantine.faults.values() if source.quarantine else ["false"]
    )
    return raw_df.selectExpr(
        *(clean_exprs.get(name, f"`{name}`") for name in raw_df.columns)
    ).selectExpr("*", f"{' OR '.join(reject_conditions)} AS {REJECTED}")


def filter_valid_rows(cleaned_df: DataFrame) -> DataFrame:
    """Return the rows that are not flagged as rejected."""
    return cleaned_df.filter(f"NOT {REJECTED}")


def filter_quarantined_rows(cleaned_df: DataFrame, source: Source) -> DataFrame:
    """Return the rejected rows with their unrounded values and the reject reason."""
    reason_expr = f"{literal(source.quarantine.reason)} AS {REJECT_REASON}"
    return cleaned_df.filter(REJECTED).selectExpr(
        ORDER_COLUMN, *source.columns, reason_expr
    )


def add_derived_columns(cleaned_df: DataFrame, source: Source) -> DataFrame:
    """Add a transaction's ``date_key`` and its metrics, computed from the unrounded values."""
    derived_exprs = [f"{field.formula} AS {field.name}" for field in source.derived]
    if source.date_column:
        derived_exprs.append(f"{date_key(source.date_column)} AS date_key")
    return cleaned_df.selectExpr("*", *derived_exprs)


def apply_load_transforms(cleaned_df: DataFrame, source: Source) -> DataFrame:
    """Add the derived columns and cast all declared fields to their warehouse types."""
    derived_df = add_derived_columns(cleaned_df, source)
    cast_exprs = {
        field.name: _cast_field_sql(field) for field in source.fields + source.derived
    }
    return derived_df.selectExpr(
        *(cast_exprs.get(name, f"`{name}`") for name in derived_df.columns)
    )


def conform_to_schema(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Select only the given fields, in order, and cast them to their warehouse types."""
    return df.selectExpr(*map(_cast_field_sql, fields))


def _cleaned(field: Field) -> str:
    if field.is_date:
        return parse_date(field.name)
    if field.is_decimal:
        return nan_to_null(field.name)
    if field.default is not None:
        return f"coalesce({field.name}, {literal(field.default)})"
    return field.name


def _cast_field_sql(field: Field) -> str:
    if field.is_decimal:
        return f"{to_decimal(field.name, field.type.precision, field.type.scale)} AS {field.name}"
    return f"CAST({field.name} AS {field.type.simpleString()}) AS {field.name}"
