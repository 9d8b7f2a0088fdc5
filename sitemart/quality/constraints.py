"""Warehouse constraints, checked with Spark jobs because Parquet tables do not enforce them.

They are stricter than the quarantine rules: a row with negative delay hours passes both those
rules and the quality gate, but fails here.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitemart.frames import create_literal_df
from sitemart.functions.text import literal
from sitemart.model.sources import MASTERS, SOURCES
from sitemart.model.spec import ORDER_COLUMN, Field, Source
from sitemart.model.star import DIM_DATE, MASTER_DIMENSIONS
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import union_all
from sitemart.plans.batch import Batch
from sitemart.plans.cleaning import REJECTED
from sitemart.plans.star import StagedStar
from sitemart.quality.accounting import RECORD_KEY_COLUMNS, get_record_versions


@dataclass(frozen=True)
class ColumnRule:
    """A column-level constraint checked at load time.

    Attributes:
        fault: Description of the violation, for error messages.
        test: Returns a SQL predicate that is true for a field's invalid values, or None if the
            rule does not apply to the field.
    """

    fault: str
    test: Callable[[Field], str | None]

    def fields(self, source: Source) -> list[Field]:
        """Return the source's input fields that this rule applies to."""
        return [field for field in source.fields if self.test(field)]

    def offences(self, source: Source) -> str:
        """Return SQL for the ``offences`` bitmask: bit n is set if the n-th checked field fails."""
        conditions = map(self.test, self.fields(source))
        bit_exprs = (
            f"if({condition}, {1 << slot}L, 0L)"
            for slot, condition in enumerate(conditions)
        )
        return f"{' | '.join(bit_exprs)} AS offences"


def _missing_value_sql(field: Field) -> str | None:
    return f"{field.name} IS NULL" if field.required else None


def _out_of_range_sql(field: Field) -> str | None:
    """Return a range check on the rounded value. Only out-of-range raw values are rounded."""
    if not field.bounds:
        return None
    rounded_expr = f"round({field.name}, {field.type.scale if field.is_decimal else 0})"
    return (
        f"{field.bounds.excludes(field.name)} AND {field.bounds.excludes(rounded_expr)}"
    )


def _type_overflow_sql(field: Field) -> str | None:
    if field.max_length:
        return f"length({field.name}) > {field.max_length}"
    if field.is_decimal:
        may_overflow = (
            f"abs({field.name}) > 1e{field.type.precision - field.type.scale - 1}"
        )
        return f"{may_overflow} AND try_cast({field.name} AS {field.type.simpleString()}) IS NULL"
    return None


NOT_NULL = ColumnRule("is missing", _missing_value_sql)
IN_RANGE = ColumnRule("is out of range", _out_of_range_sql)
TYPE_FIT = ColumnRule("does not fit its type", _type_overflow_sql)

# Deduplication already makes the record key unique, so checking kept rows only justifies a
# shuffle of the fact table when the unique key differs from the record key.
_SOURCES_WITH_SEPARATE_UNIQUE_KEY = tuple(
    s for s in SOURCES if s.unique_key not in ((), s.record_key)
)


def audit_columns(batch: Batch, rule: ColumnRule) -> DataFrame:
    """Count violations of ``rule`` per column, for all rows and for kept rows.

    Each row's violations are encoded as a bitmask with one bit (``slot``) per checked column, so
    the checked values stay out of the deduplication shuffle. Rows are counted by bitmask, and only
    the few distinct masks are decoded. ``longest_text`` is a string column's maximum length.
    """
    sources = [source for source in SOURCES if rule.fields(source)]
    pattern_dfs = [
        _count_input_violation_patterns(batch, sources, rule),
        _count_kept_violation_patterns(batch, sources, rule),
    ]
    columns_df = create_literal_df(
        batch.spark,
        [
            (s.name, field.name, slot)
            for s in sources
            for slot, field in enumerate(rule.fields(s))
        ],
        "source_name string, column_name string, slot int",
    )
    kept_violations = "coalesce(sum(kept_rows * getbit(offences, slot)), 0)"
    return summarize(
        columns_df.join(union_all(pattern_dfs), "source_name", "left"),
        ["source_name", "column_name"],
        all_violations="coalesce(sum(all_rows * getbit(offences, slot)), 0)",
        kept_violations=kept_violations,
        blocks=f"{kept_violations} > 0",
        longest_text="max(lengths[slot])",
    )


def audit_unique_keys(batch: Batch) -> DataFrame:
    """Count duplicates beyond the first row per unique key, for all rows and for kept rows."""
    sources = [source for source in SOURCES if source.unique_key]
    all_key_dfs = (
        _select_key_values(s.name, batch.cleaned(s), s.unique_key) for s in sources
    )
    kept_key_dfs = (
        _select_key_values(s.name, batch.kept(s), s.unique_key)
        for s in _SOURCES_WITH_SEPARATE_UNIQUE_KEY
    )
    count_dfs = [
        create_literal_df(
            batch.spark, [(source.name,) for source in sources], "source_name string"
        ),
        _count_duplicate_keys(all_key_dfs).withColumnRenamed("row_count", "all_rows"),
        _count_duplicate_keys(kept_key_dfs).withColumnRenamed("row_count", "kept_rows"),
    ]
    return summarize(
        union_all(count_dfs),
        ["source_name"],
        all_violations="coalesce(sum(all_rows), 0)",
        kept_violations="coalesce(sum(kept_rows), 0)",
    ).withColumn("blocks", expr("kept_violations > 0"))


def get_column_violation_conditions(source: Source) -> dict[str, str]:
    """Return SQL violation conditions for a source's column rules, keyed by error message."""
    return {
        f"{source.name}.{field.name} {rule.fault}": condition
        for field in source.fields + source.derived
        for rule in (NOT_NULL, IN_RANGE, TYPE_FIT)
        if (condition := rule.test(field))
    }


def count_unique_key_violations(star: StagedStar) -> DataFrame:
    """Return a ``finding`` and duplicate ``row_count`` per unique constraint, even if zero."""
    key_dfs = [
        _select_key_values(source.name, star.kept(source), source.unique_key)
        for source in MASTERS
    ]
    key_dfs.append(
        _select_key_values(DIM_DATE.name, star.tables[DIM_DATE.name], ["full_date"])
    )
    surrogate_key_cols = {
        dimension.natural_key: dimension.key for dimension in MASTER_DIMENSIONS
    }
    for source in _SOURCES_WITH_SEPARATE_UNIQUE_KEY:
        grain = [surrogate_key_cols.get(column, column) for column in source.unique_key]
        key_dfs.append(_select_key_values(source.name, star.kept(source), grain))
    finding_expr = "source_name || ' repeats its unique key' AS finding"
    return _count_duplicate_keys(key_dfs).selectExpr(finding_expr, "row_count")


def _count_input_violation_patterns(
    batch: Batch, sources: Sequence[Source], rule: ColumnRule
) -> DataFrame:
    """Return input row counts and maximum string lengths by source and violation bitmask."""
    slots = range(max(len(rule.fields(source)) for source in sources))

    def select_violations_and_lengths(source: Source) -> DataFrame:
        string_cols = {
            slot: f.name for slot, f in enumerate(rule.fields(source)) if f.max_length
        }
        length_exprs = (
            f"length({string_cols.get(slot, 'NULL')}) AS length_{slot}"
            for slot in slots
        )
        source_name_expr = f"{literal(source.name)} AS source_name"
        return batch.cleaned(source).selectExpr(
            source_name_expr, rule.offences(source), *length_exprs
        )

    return summarize(
        union_all(map(select_violations_and_lengths, sources)),
        ["source_name", "offences"],
        all_rows="count(*)",
        lengths=f"array({', '.join(f'max(length_{slot})' for slot in slots)})",
    )


def _count_kept_violation_patterns(
    batch: Batch, sources: Sequence[Source], rule: ColumnRule
) -> DataFrame:
    """Count kept rows by source and violation bitmask."""
    latest_df = summarize(
        union_all(
            get_record_versions(batch, source, rule.offences(source))
            for source in sources
        ),
        RECORD_KEY_COLUMNS,
        offences=f"max_by(if({REJECTED}, NULL, offences), {ORDER_COLUMN})",
    )
    valid_df = latest_df.dropna(subset="offences")
    return summarize(valid_df, ["source_name", "offences"], kept_rows="count(*)")


def _select_key_values(
    source_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Select keys into a common schema, dropping keys with nulls as they are never duplicates."""
    return df.dropna(subset=list(key_cols)).selectExpr(
        f"{literal(source_name)} AS source_name",
        f"array({', '.join(f'CAST({column} AS string)' for column in key_cols)}) AS key",
    )


def _count_duplicate_keys(key_dfs: Iterable[DataFrame]) -> DataFrame:
    """Count duplicate rows per table, excluding the first occurrence of each key."""
    key_counts_df = union_all(key_dfs).groupBy("source_name", "key").count()
    return summarize(key_counts_df, ["source_name"], row_count="sum(count - 1)")
