"""Build dimensions and facts from a batch."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, when

from sitemart.concurrency import for_each
from sitemart.functions.dates import calendar_attributes, date_key, parse_date
from sitemart.model.sources import SOURCES
from sitemart.model.spec import ORDER_COLUMN, Dimension, Fact, Source
from sitemart.model.star import DIM_DATE, FACTS, MASTER_DIMENSIONS, TABLES
from sitemart.operators.joins import broadcast_if_small, left_join_lookup, union_all
from sitemart.operators.numbering import add_global_row_number
from sitemart.operators.positions import number_last_rows
from sitemart.plans.batch import Batch
from sitemart.plans.cleaning import (
    REJECTED,
    conform_to_schema,
    filter_quarantined_rows,
    filter_valid_rows,
    add_derived_columns,
)
from sitemart.storage.scratch import COMPACT_CODEC, materialize


@dataclass(frozen=True)
class StagedStar:
    """A batch staged in shared storage after all of its shuffles.

    Tables, rejects and checks are projections of the staged rows, so each source is deduplicated
    only once, regardless of how many of them a load uses.

    Attributes:
        staged: Each source's deduplicated rows, unrounded, with their surrogate keys. In valid
            transactions, resolved natural keys may have been set to null.
        census: Input row counts by transaction date, from ``count_rows_by_date``.
    """

    staged: Mapping[Source, DataFrame]
    census: DataFrame

    def kept(self, source: Source) -> DataFrame:
        """Return the valid rows to load, with their derived columns, before any rounding."""
        return add_derived_columns(filter_valid_rows(self.staged[source]), source)

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The eleven tables by name, in load order. Unresolved foreign keys are null."""
        return {
            table.name: (
                build_calendar(self.census)
                if table is DIM_DATE
                else conform_to_schema(self.kept(table.source), table.fields)
            )
            for table in TABLES
        }

    @cached_property
    def rejects(self) -> dict[str, DataFrame]:
        """Each fact's quarantined rows, keyed by ``<fact>_rejects``."""
        return {
            fact.rejects_name: filter_quarantined_rows(
                self.staged[fact.source], fact.source
            ).drop(ORDER_COLUMN)
            for fact in FACTS
        }


def build_star(
    batch: Batch, keep_ids: bool = False, stage_facts: bool = True
) -> StagedStar:
    """Stage a full batch: first the dimensions, then the facts that look up their keys.

    Unless ``keep_ids`` is set, a valid row's natural keys are set to null as soon as they resolve
    to surrogate keys, to avoid storing or shuffling them further.

    Disable ``stage_facts`` if the star schema is written only once. Only the selection of
    transaction rows is then materialized. Their values are read from the batch, which must not
    change in the meantime.
    """
    dimension_dfs = for_each(
        batch.spark, MASTER_DIMENSIONS, partial(_stage_master, batch)
    )
    key_maps = for_each(
        batch.spark,
        dimension_dfs,
        lambda d: broadcast_if_small(dimension_dfs[d].select(d.natural_key, d.key)),
    )

    def prepare_fact(fact: Fact) -> DataFrame:
        fact_df = _join_dimension_keys(batch, key_maps, keep_ids, fact)
        return materialize(fact_df, COMPACT_CODEC) if stage_facts else fact_df

    fact_dfs = for_each(batch.spark, FACTS, prepare_fact)
    staged_dfs = {
        table.source: df for table, df in {**dimension_dfs, **fact_dfs}.items()
    }
    return StagedStar(staged_dfs, materialize(count_rows_by_date(batch, SOURCES)))


def build_dimension(batch: Batch, dimension: Dimension) -> DataFrame:
    """Build a single dimension table."""
    return conform_to_schema(_stage_master(batch, dimension), dimension.fields)


def build_facts(batch: Batch, facts: Iterable[Fact]) -> dict[Fact, DataFrame]:
    """Build the given fact tables, reading only natural keys from the master sources."""
    facts = list(facts)
    key_maps = build_key_maps(
        batch, {dimension for fact in facts for dimension in fact.dimensions}
    )

    def build_fact(fact: Fact) -> DataFrame:
        joined_df = link(
            batch.kept(fact.source), {d: key_maps[d] for d in fact.dimensions}
        )
        fact_df = add_derived_columns(joined_df, fact.source).selectExpr(
            ORDER_COLUMN, *fact.columns[1:]
        )
        return conform_to_schema(
            add_global_row_number(fact_df, [ORDER_COLUMN], fact.key), fact.fields
        )

    return for_each(batch.spark, facts, build_fact)


def count_rows_by_date(batch: Batch, sources: Iterable[Source]) -> DataFrame:
    """Count input rows by ``full_date``, which is null for master data and unparseable dates.

    Rows are grouped by the raw date string, so each distinct string is parsed only once.
    """
    raw_dates_df = union_all(
        batch.raw(source).selectExpr(
            f"CAST({source.date_column or 'NULL'} AS string) AS spelling"
        )
        for source in sources
    )
    counts_df = raw_dates_df.groupBy("spelling").count()
    return counts_df.selectExpr(
        f"{parse_date('spelling')} AS full_date", "count AS input_rows"
    )


def build_calendar(date_counts_df: DataFrame) -> DataFrame:
    """Build the date dimension from all transaction dates, including replaced and rejected rows."""
    dates_df = date_counts_df.select("full_date").dropna().distinct()
    attributes = {"date_key": date_key("full_date"), **calendar_attributes("full_date")}
    calendar_df = dates_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in attributes.items())
    )
    return conform_to_schema(calendar_df, DIM_DATE.fields)


def build_key_maps(
    batch: Batch, dimensions: Iterable[Dimension]
) -> dict[Dimension, DataFrame]:
    """Build each dimension's natural-to-surrogate key map, which depends only on its set of IDs."""
    return for_each(
        batch.spark, dimensions, lambda d: _add_surrogate_key(batch.ids(d.source), d)
    )


def link(df: DataFrame, key_maps: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Add each dimension's surrogate key to transaction rows, or null if there is no match."""
    for dimension, key_map_df in key_maps.items():
        df = left_join_lookup(df, key_map_df, dimension.natural_key, dimension.key)
    return df


def _add_surrogate_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add surrogate keys 1..N, sorted by natural key in code-point order with nulls last."""
    order_by = [asc_nulls_last(dimension.natural_key)]
    numbered_df = add_global_row_number(
        df, order_by, dimension.key, at_most=dimension.max_key
    )
    return numbered_df.withColumn(dimension.key, expr(f"CAST({dimension.key} AS int)"))


def _stage_master(batch: Batch, dimension: Dimension) -> DataFrame:
    source = dimension.source
    return _add_surrogate_key(
        batch.last_rows(source).selectExpr(*source.columns, REJECTED), dimension
    )


def _join_dimension_keys(
    batch: Batch, key_maps: Mapping[Dimension, DataFrame], keep_ids: bool, fact: Fact
) -> DataFrame:
    cleaned_df = batch.cleaned(fact.source).selectExpr(
        ORDER_COLUMN, *fact.source.columns, REJECTED
    )
    stored_df = cleaned_df if batch.stored else materialize(cleaned_df, COMPACT_CODEC)
    fact_df = number_last_rows(
        stored_df, fact.source.record_key, ORDER_COLUMN, f"NOT {REJECTED}", fact.key
    )
    for dimension in fact.dimensions:
        fact_df = link(fact_df, {dimension: key_maps[dimension]})
        keep_natural_key = expr(f"{keep_ids} OR {REJECTED} OR {dimension.key} IS NULL")
        fact_df = fact_df.withColumn(
            dimension.natural_key, when(keep_natural_key, col(dimension.natural_key))
        )
    return fact_df
