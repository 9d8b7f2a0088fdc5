"""Test the shuffle and write volume of warehouse loads."""

from pathlib import Path

import pyarrow.parquet as pq

from sitemart.model.sources import COSTS
from sitemart.model.star import FACT_COSTS, FACTS
from sitemart.plans.batch import Batch
from sitemart.plans.star import build_facts, build_star
from sitemart.sinks.clustered import write_clustered
from sitemart.warehouse import changes
from sitemart.warehouse.queries import view_refresh, warehouse_reload
from sitemart.warehouse.rehearsal import SandboxWarehouse
from tests.comparison import count_shuffles_with_column, to_sorted_tuples
from tests.one_row_batch import Delivery


def test_build_star_does_not_shuffle_measures(spark, tmp_path, staged_plans):
    build_star(Batch.from_parquet(spark, Delivery().write(tmp_path)))
    assert count_shuffles_with_column("cost_id", staged_plans) == 1
    assert count_shuffles_with_column("quantity", staged_plans) == 0


def test_quality_gate_failure_leaves_readable_gzipped_fact_exports(spark, tmp_path):
    delivery = Delivery().add(COSTS, cost_id="K2", actual_cost_myr=-1.0)
    attempt = SandboxWarehouse(spark).load(delivery.write(tmp_path))
    assert attempt.failed_at == "quality_gate"
    for fact in FACTS:
        export_dir = Path(attempt.run.exports.folder(fact.name).removeprefix("file:"))
        assert {file.suffix for file in export_dir.glob("part-*")} == {".gz"}
        assert [
            row[fact.key] for row in attempt.run.exports.read(fact.name).collect()
        ] == [1]


def test_write_clustered_uses_zstd_compression(spark, tmp_path):
    costs_df = build_facts(Delivery().batch(spark), [FACT_COSTS])[FACT_COSTS]
    write_clustered(FACT_COSTS, costs_df, str(tmp_path / "costs"))
    (file,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_change_feed_joins_only_changed_blocks(spark, monkeypatch):
    delivery = Delivery()
    join_inputs = {}
    original_changes = changes._changes
    for i in range(2, 201):
        delivery.add(COSTS, cost_id=f"K{i}")
    before = build_star(delivery.batch(spark), keep_ids=True)
    delivery.change(COSTS, quantity=None).add(COSTS, cost_id="K150")
    delivery.add(COSTS, cost_id="K199", actual_cost_myr=-1.0)
    after = build_star(delivery.batch(spark), keep_ids=True)

    def spy_changes(table, *dfs):
        join_inputs[table] = dfs
        return original_changes(table, *dfs)

    monkeypatch.setattr(changes, "_changes", spy_changes)
    assert to_sorted_tuples(changes.build_change_feed(before, after)) == [
        (FACT_COSTS.name, "K1", None, "update", "quantity", 1, 1),
        (FACT_COSTS.name, "K199", None, "delete", None, 199, None),
    ]
    # Both join inputs contain K1's block and the resent K150; only the old one contains K199.
    assert [df.count() for df in join_inputs[FACT_COSTS]] == [64 + 2, 64 + 1]


def test_view_refresh_shuffles_fact_once_per_batch(spark, tmp_path, staged_plans):
    view_refresh(spark, Delivery().write(tmp_path))
    assert count_shuffles_with_column("quantity", staged_plans) == 2


def test_reload_key_lookups_avoid_shuffle_when_dimensions_exceed_broadcast_threshold(
    spark, tmp_path, staged_plans, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1)
    warehouse_reload(spark, Delivery().write(tmp_path))
    assert count_shuffles_with_column("quantity", staged_plans) == 2


def test_csv_records_are_staged_once_and_not_shuffled(spark, tmp_path, staged_plans):
    build_star(Batch.from_csv(spark, Delivery().write_csv(tmp_path)))
    assert count_shuffles_with_column("quantity", staged_plans) == 0
    assert sum("Scan csv" in plan and "quantity#" in plan for plan in staged_plans) == 1


def test_full_load_shuffles_measures_only_for_clustering(spark, tmp_path, staged_plans):
    assert SandboxWarehouse(spark).load(Delivery().write(tmp_path)).error is None
    for measure in ("delay_hours", "quantity", "fuel_consumed_litres", "severity"):
        assert count_shuffles_with_column(measure, staged_plans) == 1


def test_view_refresh_writes_fact_once_per_batch(spark, tmp_path, staged_plans):
    view_refresh(spark, Delivery().write(tmp_path))
    assert sum("quantity#" in plan for plan in staged_plans) == 2


def test_reload_publishes_corrected_facts_without_staging(
    spark, tmp_path, staged_plans
):
    delivery = Delivery().add(COSTS, cost_id="K2")
    sandbox = SandboxWarehouse(spark)
    sandbox.publish_unchecked(
        Batch.from_parquet(spark, delivery.write(tmp_path / "first"))
    )
    delivery.add(COSTS, actual_cost_myr=-1.0).add(COSTS, cost_id="K3", material_id="M9")
    delivery.add(COSTS, cost_id="K2", quantity=7.0)
    sandbox.publish_unchecked(
        Batch.from_parquet(spark, delivery.write(tmp_path / "second"))
    )
    assert sum("quantity#" in plan for plan in staged_plans) == 2
    costs_df = sandbox.warehouse.tables()[FACT_COSTS.name]
    assert to_sorted_tuples(
        costs_df.select("cost_key", "material_key", "quantity")
    ) == [(1, None, 3), (2, 1, 7)]


def test_csv_records_are_written_only_on_parse_and_publish(
    spark, tmp_path, staged_plans
):
    SandboxWarehouse(spark).publish_unchecked(
        Batch.from_csv(spark, Delivery().write_csv(tmp_path))
    )
    assert sum("quantity#" in plan for plan in staged_plans) == 2


def test_write_clustered_derives_month_key_after_shuffle(spark, tmp_path, staged_plans):
    costs_df = build_facts(Delivery().batch(spark), [FACT_COSTS])[FACT_COSTS]
    write_clustered(FACT_COSTS, costs_df, str(tmp_path / "costs"))
    assert count_shuffles_with_column("month_key", staged_plans) == 0
    assert (tmp_path / "costs" / "month_key=202501").is_dir()
