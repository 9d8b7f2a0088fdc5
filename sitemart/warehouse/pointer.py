"""SQL for the views that resolve every public warehouse relation to the same batch.

A catalog can only swap one relation at a time, so each batch has its own tables and a single
pointer view unions the eleven tables of the live batch. The public tables and reports are static
views that filter the pointer view. Spark resolves it once per statement, and the optimizer prunes
the other ten union branches, leaving a plain scan with that table's partitions and statistics.
"""

import re
from collections.abc import Mapping

from sitemart.model.spec import Fact, Table
from sitemart.model.star import DIM_DATE, TABLES
from sitemart.reports.views import VIEWS
from sitemart.sinks.clustered import MONTH_KEY

POINTER_VIEW = "published"

_COLUMN_TYPES = {
    field.name: field.type.simpleString() for table in TABLES for field in table.fields
}
_COLUMN_TYPES[MONTH_KEY] = "int"


def build_pointer_query(batch_no: int, relations: Mapping[Table, str]) -> str:
    """Build the pointer view query over a batch's tables. With no tables, the view is empty."""
    typed_nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in _COLUMN_TYPES.items()
    )
    branches = [
        f"SELECT {batch_no} AS batch_no, '' AS table_name, {typed_nulls} WHERE false"
    ]
    for table, relation in relations.items():
        columns = ", ".join(
            name if name in _stored_columns(table) else "NULL" for name in _COLUMN_TYPES
        )
        branches.append(f"SELECT {batch_no}, '{table.name}', {columns} FROM {relation}")
    return "\nUNION ALL ".join(branches)


def parse_batch_no(query: str) -> int:
    """Extract the batch number from a query generated by ``build_pointer_query``."""
    return int(re.match(r"SELECT (\d+) AS batch_no", query)[1])


def build_public_view_queries(pointer_view: str) -> dict[str, str]:
    """Build the view queries for the eleven tables and six reports, keyed by view name."""

    def build_subquery(table: Table) -> str:
        columns = ", ".join(_stored_columns(table))
        return (
            f"(SELECT {columns} FROM {pointer_view} WHERE table_name = '{table.name}')"
        )

    def build_view_query(table: Table) -> str:
        """Build a table's view query, semi-joining fact tables to the date dimension.

        The dimension is small and contains every fact date. The join lets Spark prune month
        partitions for any filter on ``date_key``.
        """
        if not isinstance(table, Fact):
            return build_subquery(table)
        return f"""
            SELECT /*+ BROADCAST(calendar) */ {", ".join(table.columns)}
            FROM {build_subquery(table)} fact SEMI JOIN {build_subquery(DIM_DATE)} calendar
              ON fact.date_key = calendar.date_key
              AND fact.{MONTH_KEY} = int(calendar.date_key div 100)
        """

    subqueries = {table.name: build_subquery(table) for table in TABLES}
    return {t.name: build_view_query(t) for t in TABLES} | {
        view.name: view.sql(subqueries) for view in VIEWS
    }


def _stored_columns(table: Table) -> list[str]:
    return [*table.columns, MONTH_KEY] if isinstance(table, Fact) else table.columns
