"""Test CSV reading and delivery loads against Python's csv module, using synthetic data."""

import csv
import gzip
import re
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import BooleanType, IntegerType, StringType

from sitemart.errors import MissingSourceError
from sitemart.functions.text import MISSING_VALUE_TOKENS
from sitemart.model.sources import COSTS, INCIDENTS, SITES, SOURCES
from sitemart.plans.batch import Batch
from sitemart.sources.archive import restore_deliveries
from sitemart.sources.csv_files import read_csv_sources
from sitemart.sources.parquet import read_line_archive
from sitemart.sources.queries import csv_cost_records, csv_source_scan
from sitemart.warehouse.queries import csv_delivery_load
from tests.awkward_data import write_source
from tests.comparison import assert_rows_equal, run_reference_query, to_sorted_tuples

# (delivery_no, source_name, file_no, line_text) for each line. Two cost files are interleaved
# so that the latest record for a cost is not in the last file.
EDGE_CASE_LINES = [
    (1, "project_costs", 2, None),
    (1, "project_costs", 2, ""),
    (1, "project_costs", 2, 'quantity,"cost_id",remarks,Cost_Date,actual_cost_myr'),
    (1, "project_costs", 1, ",".join(COSTS.columns)),
    (1, "project_costs", 2, '-0.0,K1,"a, ""b""",2025-01-02,-1'),
    (1, "project_costs", 1, 'K1, P1 ,"NA",,2025-1-2,"x\\",1e3,"12,50",0,surplus'),
    (1, "project_costs", 1, "#N/A,P2"),
    (1, "project_costs", 1, '""'),
    (1, "project_costs", 1, "  "),
    (1, "project_costs", 1, ",".join(COSTS.columns)),
    (1, "safety_incidents", 1, "reportable,lost_time_days"),
    (1, "safety_incidents", 1, "TRUE,50.0"),
    (1, "safety_incidents", 1, "true,50"),
    (1, "safety_incidents", 1, "yes,50.5"),
    (1, "invoices", 1, "not,a,source"),
    (-2, "project_costs", 1, ",".join(COSTS.columns)),
    (-2, "sites", 1, None),
    (7, "", 1, "no,source,either"),
]


@pytest.fixture(scope="module")
def odd_archive(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    delivery_nos, source_names, file_nos, line_texts = zip(
        *EDGE_CASE_LINES, strict=True
    )
    columns = {
        "src_order": pa.array(range(len(line_texts)), pa.int64()),
        "delivery_no": pa.array(delivery_nos, pa.int32()),
        "source_name": source_names,
        "file_no": pa.array(file_nos, pa.int32()),
        "line_text": line_texts,
    }
    pq.write_table(pa.table(columns), archive_dir / "csv_lines.parquet")
    return str(archive_dir)


@pytest.fixture(params=["tiny_dir", "odd_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def parse_field(field, text):
    if text is None or text in MISSING_VALUE_TOKENS:
        return None
    if field.raw_type == StringType():
        return text
    if field.raw_type == BooleanType():
        return {"true": True, "false": False}.get(text.lower())
    try:
        number = float(text)
    except ValueError:
        return None
    if field.raw_type == IntegerType():
        return int(number) if number.is_integer() and abs(number) < 2**31 else None
    return number


def parse_date(text) -> date | None:
    try:
        is_well_formed = re.fullmatch(r"\d{4}-\d\d?-\d\d?", text or "")
        return datetime.strptime(text, "%Y-%m-%d").date() if is_well_formed else None
    except ValueError:
        return None


def read_archive(archive_dir):
    """Return typed records grouped by delivery and source, in source order."""
    sources_by_name = {source.name: source for source in SOURCES}
    headers, records = {}, {}
    for line in (
        pq.read_table(f"{archive_dir}/csv_lines.parquet")
        .sort_by("src_order")
        .to_pylist()
    ):
        src_order, delivery_no, name, file_no, text = line.values()
        if name not in sources_by_name:
            continue
        source_records = records.setdefault((delivery_no, sources_by_name[name]), [])
        if not text:
            continue
        cells = next(csv.reader([text]))
        header = headers.setdefault((delivery_no, name, file_no), cells)
        if header is not cells:
            row = dict(zip(header, cells, strict=False))
            values = {
                f.name: parse_field(f, row.get(f.name))
                for f in sources_by_name[name].fields
            }
            source_records.append({"src_order": src_order, **values})
    return records


def test_source_scan_profiles_all_declared_columns(spark, archive):
    expected = []
    for (delivery_no, source), records in read_archive(archive).items():
        for column in source.columns:
            values = [record[column] for record in records]
            counts = len(values), values.count(None), len(set(values) - {None})
            expected.append((delivery_no, source.name, column, *counts))
    assert_rows_equal(csv_source_scan(spark, archive).collect(), expected)


def test_cost_deduplication_keeps_latest_record_across_files(spark, archive):
    versions = defaultdict(list)
    for (delivery_no, source), records in read_archive(archive).items():
        for record in records if source is COSTS else []:
            versions[delivery_no, record["cost_id"]].append(record)
    expected = []
    for (delivery_no, _), records in versions.items():
        latest = records[-1] | {"cost_date": parse_date(records[-1]["cost_date"])}
        min_cost = min(latest["planned_cost_myr"] or 0, latest["actual_cost_myr"] or 0)
        is_valid = latest["cost_date"] is not None and min_cost >= 0
        expected.append(
            (delivery_no, *map(latest.get, COSTS.columns), len(records), is_valid)
        )
    assert_rows_equal(csv_cost_records(spark, archive).collect(), expected)


def test_restore_deliveries_preserves_archived_lines(spark, odd_archive, tmp_path):
    deliveries = restore_deliveries(
        read_line_archive(spark, odd_archive), str(tmp_path / "files")
    )
    assert deliveries.contents() == {-2: [SITES, COSTS], 1: [COSTS, INCIDENTS], 7: []}
    for file_no in (1, 2):
        (file,) = Path(deliveries.folder(1)).glob(
            f"*=project_costs/file_no={file_no}/*.txt"
        )
        archived = [
            line[3] or ""
            for line in EDGE_CASE_LINES
            if line[:3] == (1, COSTS.name, file_no)
        ]
        assert file.read_text().splitlines() == archived
    costs_df = deliveries.in_archived_order(COSTS, deliveries.records(COSTS)[COSTS])
    expected = [record.values() for record in read_archive(odd_archive)[1, COSTS]]
    assert_rows_equal(costs_df.select("src_order", *COSTS.columns).collect(), expected)


def test_failed_delivery_keeps_last_successful_load_published(
    spark, tiny_dir, tmp_path
):
    records = read_archive(tiny_dir)
    expected, published = [], (None, 0)
    for delivery_no in sorted({number for number, _ in records}):
        data_dir = tmp_path / str(delivery_no)
        data_dir.mkdir()
        failed_at, counts = "missing_source", [None] * 4
        if all((delivery_no, source) in records for source in SOURCES):
            for source in SOURCES:
                write_source(data_dir, source, records[delivery_no, source])
            ((failed_at,),) = to_sorted_tuples(
                run_reference_query(data_dir, "load_outcome")
            )
        if not failed_at:
            metrics = ["input_rows", "accepted_rows", "rejected_rows", "reject_ratio"]
            counts = to_sorted_tuples(
                run_reference_query(data_dir, "quality_report").select(metrics)
            )[0]
            published = delivery_no, sum(
                run_reference_query(data_dir, "star_sizes")["built_rows"].to_pylist()
            )
        expected.append(
            (
                delivery_no,
                "FAILED" if failed_at else "SUCCESS",
                failed_at,
                *counts,
                *published,
            )
        )
    assert_rows_equal(csv_delivery_load(spark, tiny_dir).collect(), expected)
    assert (
        len({row[2] for row in expected}) == 5
    ), "the sample should show every outcome"


@pytest.mark.parametrize("split_files", [False, True])
def test_preserves_source_order_across_files_and_splits(
    spark, tmp_path, set_conf, split_files
):
    set_conf("spark.sql.files.maxPartitionBytes", 2_000)
    set_conf("spark.sql.files.openCostInBytes", 0)
    (tmp_path / "a 100% [draft].csv").write_text(
        "\ncost_id\n" + "".join(f"{n}\n" for n in range(50))
    )
    (tmp_path / "b.csv").write_text(
        "x,cost_id\r\n" + "".join(f",{n}\r\n" for n in range(50, 3_000))
    )
    (tmp_path / "c é+.csv.gz").write_bytes(
        gzip.compress(b"cost_id,src_order\n3000,first\n")
    )
    costs_df = read_csv_sources(spark, {COSTS: str(tmp_path)}, split_files=split_files)[
        COSTS
    ]
    assert (costs_df.rdd.getNumPartitions() > 8) == split_files
    sorted_rows = costs_df.orderBy("src_order").collect()
    assert [int(row.cost_id) for row in sorted_rows] == list(range(3_001))


def test_reads_multiline_csv_with_bom_unless_files_are_split(spark, tmp_path):
    (tmp_path / "sites.csv").write_text(
        'site_id,site_name\nS1,"Gate\n""B"""\n', encoding="utf-8-sig"
    )
    source_paths = {SITES: str(tmp_path / "sites.csv")}
    sites_df = read_csv_sources(spark, source_paths)[SITES]
    assert to_sorted_tuples(sites_df.select("site_id", "site_name")) == [
        ("S1", 'Gate\n"B"')
    ]
    with pytest.raises(Exception, match="quoted field spans lines"):
        read_csv_sources(spark, source_paths, split_files=True)[SITES].collect()


@pytest.mark.parametrize("split_files", [False, True])
def test_ignores_src_order_column_in_input(spark, tmp_path, split_files):
    (tmp_path / "costs.csv").write_text(
        'src_order,cost_id\n9,5" pipe\nPO-7,"a,""b"""\n1,last\n'
    )
    costs_df = read_csv_sources(spark, {COSTS: str(tmp_path)}, split_files=split_files)[
        COSTS
    ]
    cost_ids = [row.cost_id for row in costs_df.orderBy("src_order").collect()]
    assert cost_ids == ['5" pipe', 'a,"b"', "last"]


def test_reads_file_without_declared_columns_as_nulls(spark, tmp_path):
    for source in SOURCES:
        (tmp_path / f"{source.name}.csv").write_text("id\n1\n")
    costs_df = Batch.from_csv(spark, str(tmp_path)).raw(COSTS)
    assert to_sorted_tuples(costs_df.select(*COSTS.columns)) == [
        (None,) * len(COSTS.columns)
    ]


def test_error_lists_all_missing_sources(spark, tmp_path):
    for source in SOURCES[2:]:
        (tmp_path / f"{source.name}.csv").touch()
    (tmp_path / "sites.csv").mkdir()
    (tmp_path / "sites.csv" / "_SUCCESS").touch()
    with pytest.raises(MissingSourceError, match="projects, sites$"):
        Batch.from_csv(spark, str(tmp_path))
