"""Generate a small synthetic batch full of edge cases: nulls, NaN, ties and skewed keys."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, IntegerType

from sitemart.model.sources import MASTERS, SOURCES
from sitemart.model.spec import Field, Source

EDGE_CASE_IDS = (None, "", "x1", "X1 ", "X10", "É1", "Ａ", "\U0001f3d7", "X" * 21)
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "NA",
    'a,"b" \\',
    "two\nlines",
    "é",
    "é",
    " pad ",
    "区" * 201,
)
EDGE_CASE_DATES = (
    None,
    "",
    "2025-02-30",
    "2025-1-2",
    "02/01/2025",
    "2025-01-02 ",
    "2025-01-02\n",
    "2025-01-02T08:00",
    "2025-01",
    "0000-01-01",
    "0225-03-04",
    "1582-10-10",
    "2024-02-29",
    "2025-12-29",
    "9999-12-30",
)
EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.004,
    -0.005,
    -3.0,
    0.005,
    1.005,
    2.675,
    24.004,
    24.005,
    100.0,
    100.004,
    999.995,
    9999.995,
    123456789012.345,
    1e16,
    1e300,
)
CATEGORIES = (
    "Material",
    "Material",
    "Material",
    "material",
    "Material ",
    "Wages",
    None,
)
RECEIVED_AT_BOUNDARIES = (
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
)

RUN_EVENT_TYPES = {
    "event_id": pa.int64(),
    "run_id": pa.string(),
    "status": pa.string(),
    "event_time": pa.timestamp("us", "UTC"),
    "source_rows": pa.int64(),
    "rejected_rows": pa.int64(),
    "error_message": pa.string(),
    "settings_json": pa.string(),
}


def write_source(output_dir: Path, source: Source, rows: list[dict]) -> None:
    """Write rows as a Parquet source with several row groups."""
    schema = pa.schema(
        [("src_order", pa.int64()), ("received_at", pa.timestamp("us", "UTC"))]
        + [(field.name, to_arrow_type(field.raw_type)) for field in source.fields]
    )
    table = pa.Table.from_pylist(rows, schema)
    pq.write_table(table, output_dir / f"{source.name}.parquet", row_group_size=100)


def write_edge_case_batch(output_dir: Path, seed: int = 7, num_rows: int = 600) -> None:
    """Write run events and all ten sources, with ``num_rows`` rows per transaction source."""
    rng = random.Random(seed)
    for source in SOURCES:
        source_row_count = num_rows // 8 if source in MASTERS else num_rows
        src_orders = rng.sample(range(-(2**62), 2**62, 2**20), source_row_count)
        write_source(
            output_dir,
            source,
            [_random_row(rng, source, src_order, num_rows) for src_order in src_orders],
        )
    events = [_random_run_event(rng, event_id) for event_id in range(num_rows // 2)]
    events += rng.choices(events, k=len(events) // 10)
    table = pa.Table.from_pylist(events, pa.schema(RUN_EVENT_TYPES))
    pq.write_table(table, output_dir / "run_events.parquet")


def _random_row(
    rng: random.Random, source: Source, src_order: int, num_rows: int
) -> dict:
    values = {
        field.name: _random_value(rng, source, field, num_rows)
        for field in source.fields
    }
    return {"src_order": src_order, "received_at": _random_timestamp(rng), **values}


def _random_value(
    rng: random.Random, source: Source, field: Field, num_rows: int
) -> object:
    is_edge_case = rng.random() < 0.15
    if field.name.endswith("_id"):
        is_record_id = source not in MASTERS and field is source.fields[0]
        id_suffix = (
            1
            if rng.random() < 0.33
            else rng.randrange(num_rows if is_record_id else 16)
        )
        return rng.choice(EDGE_CASE_IDS) if is_edge_case else f"X{id_suffix}"
    if field.is_date:
        day = rng.choice((date(2024, 12, 10), date(2025, 6, 10))) + timedelta(
            rng.randrange(45)
        )
        return rng.choice(EDGE_CASE_DATES) if is_edge_case else day.isoformat()
    if field.is_decimal:
        upper_bound = field.bounds.high if field.bounds and field.bounds.high else 60
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if is_edge_case
            else rng.randrange(int(upper_bound) * 200) / 200
        )
    if field.type == IntegerType():
        return (
            rng.choice((None, -1, 0, 2**31 - 1)) if is_edge_case else rng.randrange(40)
        )
    if field.type == BooleanType():
        return rng.choice((True, False, None))
    if field.name == "cost_category":
        return rng.choice(CATEGORIES)
    return (
        rng.choice(EDGE_CASE_STRINGS)
        if is_edge_case
        else rng.choice(("Alpha", "ALPHA", "Beta", "Gamma"))
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp biased toward ties and values at or just before midnight UTC."""
    time_offset = rng.choice(
        (timedelta(0), timedelta(microseconds=-1), timedelta(hours=17, seconds=0.25))
    )
    day_offset = timedelta(rng.choice((0, 0, 8, rng.randrange(-20, 40))))
    return rng.choice(RECEIVED_AT_BOUNDARIES) + day_offset + time_offset


def _random_run_event(rng: random.Random, event_id: int) -> dict:
    # These are dummy credentials for testing.
    settings = {
        "raw_data_dir": '/in/"é"',
        "processed_data_dir": rng.choice(("/out", "", None)),
        "warehouse_target": rng.choice(("local", "CLOUD", "cloud", None)),
        "warehouse_schema": "near",
        "cloud_schema": "FAR",
        "cloud_database": "SITES",
        "reject_threshold": rng.choice((0.05, 1, 1e-7)),
        "batch_size": 5000,
        "db_user": "made-up-user",
        "db_password": "made-up-password",
    }
    payload = json.dumps(
        {name: value for name, value in settings.items() if rng.random() < 0.9}
    )
    invalid_payloads = (
        payload[:-1],
        payload[:40],
        f"{payload} x",
        payload * 2,
        payload.replace('"', "'"),
        None,
        "[]",
        "",
    )
    return {
        "event_id": event_id,
        "run_id": f"run-{rng.randrange(90)}",
        "status": rng.choice(
            ("RUNNING", "RUNNING", "SUCCESS", "SUCCESS", "FAILED", "success")
        ),
        "event_time": _random_timestamp(rng),
        "source_rows": rng.choice((None, 0, 3, 2_000_000, 18_206)),
        "rejected_rows": rng.choice((None, 0, 1, 3, 5, 900)),
        "error_message": rng.choice((None, "", "line\nbreak", "\U0001f3d7" * 2_001)),
        "settings_json": (
            payload if rng.random() < 0.5 else rng.choice(invalid_payloads)
        ),
    }
