"""A valid synthetic batch with one row per source that tests can customize."""

from __future__ import annotations

import csv
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sitemart.frames import create_literal_df
from sitemart.model import sources
from sitemart.model.spec import Source
from sitemart.plans.batch import Batch
from tests.awkward_data import write_source

DAY = "2025-01-02"
RECEIVED_AT = datetime(2025, 1, 3, tzinfo=UTC)

VALID_ROWS = {
    sources.PROJECTS: (
        "P1",
        "Depot",
        "Rail",
        "Active",
        "2024-05-01",
        "2026-05-01",
        1e6,
        "Metro",
    ),
    sources.SITES: ("S1", "P1", "Yard", "Town", "North", 3.1, 101.6, 4.5),
    sources.CONTRACTORS: ("C1", "Builder", "Roads", "G7", 90.0),
    sources.WORKERS: ("W1", "Worker", "C1", "Welder", "Senior", "Staff"),
    sources.EQUIPMENT: (
        "E1",
        "Digger",
        "Excavator",
        "Maker",
        "M-1",
        "Company",
        "In Use",
        200.0,
    ),
    sources.MATERIALS: ("M1", "Mix", "Concrete", "m3", 300.0, "Supplier"),
    sources.PROGRESS: ("R1", "P1", DAY, 10.0, 8.0, 100.0, 50, "Sunny", 1.0),
    sources.COSTS: ("K1", "P1", "C1", "M1", DAY, "Material", 1000.0, 1100.0, 3.0),
    sources.USAGE: ("U1", "P1", "E1", DAY, 8.0, 2.0, 10.0, 60.0, 0.0),
    sources.INCIDENTS: (
        "I1",
        "P1",
        "S1",
        "C1",
        "W1",
        DAY,
        "Slip",
        "Near Miss",
        0,
        0.0,
        False,
    ),
}


def row(source: Source, src_order: int = 0, **overrides: object) -> dict:
    """Return the source's valid default row with the given overrides applied."""
    defaults = dict(zip(source.columns, VALID_ROWS[source], strict=True))
    return {"src_order": src_order, "received_at": RECEIVED_AT, **defaults, **overrides}


def make_source_df(spark: SparkSession, source: Source, rows: list[dict]) -> DataFrame:
    return create_literal_df(
        spark, [tuple(record.values()) for record in rows], source.raw_schema
    )


class Delivery:
    """Test batch builder that starts with one valid row per source."""

    def __init__(self) -> None:
        self.rows = {source: [row(source)] for source in sources.SOURCES}

    def change(self, source: Source, **overrides: object) -> Delivery:
        """Update the source's first row with the given overrides."""
        self.rows[source][0].update(overrides)
        return self

    def add(self, source: Source, **overrides: object) -> Delivery:
        """Append a row to the source with the given overrides."""
        self.rows[source].append(row(source, len(self.rows[source]), **overrides))
        return self

    def batch(self, spark: SparkSession) -> Batch:
        return Batch(
            spark, lambda source: make_source_df(spark, source, self.rows[source])
        )

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(exist_ok=True)
        for source, rows in self.rows.items():
            write_source(output_dir, source, rows)
        return str(output_dir)

    def write_csv(self, output_dir: Path) -> str:
        output_dir.mkdir(exist_ok=True)
        for source, rows in self.rows.items():
            with open(
                output_dir / f"{source.name}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(
                    file, list(source.columns), extrasaction="ignore"
                )
                writer.writeheader()
                writer.writerows(rows)
        return str(output_dir)
