"""Schema definition classes for sources and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
)

ORDER_COLUMN = "src_order"
"""A row's position in its source. Values are unique and increase for later rows."""

RECEIVED_AT_COLUMN = "received_at"
"""A row's ingestion timestamp. Values are not unique and may not increase with position."""


@dataclass(frozen=True)
class Bounds:
    """An inclusive range, with no upper bound if ``high`` is omitted."""

    low: float
    high: float | None = None

    def excludes(self, value: str) -> str:
        """Return a SQL predicate that is true for out-of-range values and null for null input."""
        if self.high is None:
            return f"{value} < {self.low}"
        return f"{value} NOT BETWEEN {self.low} AND {self.high}"


NON_NEGATIVE = Bounds(0)
PERCENT = Bounds(0, 100)
HOURS_IN_DAY = Bounds(0, 24)


@dataclass(frozen=True)
class Field:
    """A column definition with its warehouse type and load constraints."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    bounds: Bounds | None = None
    default: str | None = None
    formula: str | None = None

    @property
    def is_decimal(self) -> bool:
        return isinstance(self.type, DecimalType)

    @property
    def is_date(self) -> bool:
        return isinstance(self.type, DateType)

    @property
    def cleaned_type(self) -> DataType:
        """The type used during validation. Decimals remain unrounded doubles until loaded."""
        return DoubleType() if self.is_decimal else self.type

    @property
    def raw_type(self) -> DataType:
        """The type in the raw input, where dates are strings."""
        return StringType() if self.is_date else self.cleaned_type


def text(
    name: str,
    max_length: int | None = None,
    *,
    required: bool = False,
    default: str | None = None,
) -> Field:
    """Define a string column of at most ``max_length`` code points."""
    return Field(name, StringType(), required, max_length, default=default)


def number(
    name: str,
    precision: int,
    scale: int,
    bounds: Bounds | None = None,
    *,
    required: bool = False,
    formula: str | None = None,
) -> Field:
    """Define a column that is loaded as ``decimal(precision, scale)``."""
    return Field(
        name, DecimalType(precision, scale), required, bounds=bounds, formula=formula
    )


@dataclass(frozen=True)
class QuarantineRule:
    """Conditions under which rows of a transaction source are quarantined instead of loaded.

    Every row must have a valid date. A null fails ``within`` but passes ``non_negative``.
    """

    reason: str
    date_column: str
    within: tuple[tuple[str, Bounds], ...] = ()
    non_negative: tuple[str, ...] = ()

    @property
    def faults(self) -> dict[str, str]:
        """A SQL predicate for each validated column that is true when the column fails its check."""
        return {
            self.date_column: f"{self.date_column} IS NULL",
            **{
                name: f"({bounds.excludes(name)}) IS NOT FALSE"
                for name, bounds in self.within
            },
            **{
                name: f"({NON_NEGATIVE.excludes(name)}) IS TRUE"
                for name in self.non_negative
            },
        }


@dataclass(frozen=True)
class Source:
    """A source table, deduplicated by keeping the latest row per ``record_key``."""

    name: str
    record_key: tuple[str, ...]
    fields: tuple[Field, ...]
    unique_key: tuple[str, ...] = ()
    quarantine: QuarantineRule | None = None
    derived: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def date_column(self) -> str | None:
        """The transaction date column, or ``None`` for a master source."""
        return self.quarantine.date_column if self.quarantine else None

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw input."""
        columns = [
            f"{field.name} {field.raw_type.simpleString()}" for field in self.fields
        ]
        return ", ".join(
            [f"{ORDER_COLUMN} bigint", f"{RECEIVED_AT_COLUMN} timestamp", *columns]
        )

    @property
    def cleaned_schema(self) -> str:
        """The DDL schema after date parsing, excluding ingestion metadata columns."""
        return ", ".join(
            f"{f.name} {f.cleaned_type.simpleString()}" for f in self.fields
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named source or derived fields in the requested order."""
        fields_by_name = {field.name: field for field in self.fields + self.derived}
        return tuple(fields_by_name[name] for name in names)


@dataclass(frozen=True)
class Table:
    """A warehouse table, whose first column is its primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def max_key(self) -> int:
        """The maximum value of the primary key's data type."""
        return 2 ** (63 if self.fields[0].type == LongType() else 31) - 1

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The DDL schema of the stored table."""
        return ", ".join(
            f"{field.name} {field.type.simpleString()}" for field in self.fields
        )


@dataclass(frozen=True)
class Dimension(Table):
    """A table of the latest row per natural key in a master source, with a dense surrogate key."""

    source: Source

    @property
    def natural_key(self) -> str:
        return self.source.record_key[0]


@dataclass(frozen=True)
class Fact(Table):
    """A table of valid, deduplicated transactions, with natural keys replaced by surrogate keys.

    A key missing from its master source aborts the load, unless the dimension is in ``optional``.
    """

    source: Source
    dimensions: tuple[Dimension, ...]
    optional: tuple[Dimension, ...] = ()

    @property
    def rejects_name(self) -> str:
        """The name under which the fact's quarantined rows are exported."""
        return f"{self.name}_rejects"
