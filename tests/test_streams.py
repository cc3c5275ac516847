"""Streams of exports that arrive in pieces, and the tables saved from them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderwright.operators import scd
from orderwright.plans import changes, dimensions
from orderwright.plans.cleaning import order_table
from orderwright.schemas import ORDER_COLUMNS
from orderwright.sources import snapshots as snap
from orderwright.sources.tables import read_order_lines, read_order_updates
from orderwright.streaming import jobs, tables


def rows(df, columns=None):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def pieces(spark, odd):
    """Six shares of the change feed: each export is spread over all of them."""
    updates = read_order_updates(spark, odd)
    return [updates.where(F.pmod(F.xxhash64("orderItemId", "status"), F.lit(6)) == i) for i in range(6)]


def test_large_folds_take_more_tasks_and_only_new_batches(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_A_TASK", 300)
    landing, checkpoint, out, root = (str(tmp_path / n) for n in "lcor")
    lines, columns = read_order_lines(spark, odd), [c for c in ORDER_COLUMNS if c != "purchase_order_id"]
    expected, asked = rows(order_table(spark, odd), columns), []
    rebuild = jobs._latest_emissions
    monkeypatch.setattr(jobs, "_latest_emissions", lambda mine, new: asked.append(new) or rebuild(mine, new))
    for i in range(2):
        lines.where(F.pmod(F.xxhash64("orderItemId"), F.lit(2)) == i).coalesce(1).write.parquet(f"{landing}/part={i}")
        jobs.run_order_rollup(spark, landing, checkpoint, out)
        saved = jobs.save_rolled_orders(spark, out, root)
    assert rows(saved, columns) == expected == rows(jobs.rolled_order_table(spark, out), columns)
    assert [{r.batch_id for r in new.collect()} for new in asked[:2]] == [{0}, {1}]
    assert asked[1].rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("rows_a_task", [tables.ROWS_A_TASK, 500])
def test_exports_in_pieces_give_the_batch_tables_and_fold_once(spark, odd, pieces, tmp_path, monkeypatch, rows_a_task):
    monkeypatch.setattr(tables, "ROWS_A_TASK", rows_a_task)
    landing, checkpoint, out, orders_root, dim_root = (str(tmp_path / n) for n in "lcopd")
    orders = order_table(spark, odd)
    initial = scd.scd2_init(orders)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{landing}/part={i}")
        if i in (2, 5):  # the exports seen so far are folded while half of their lines are missing
            jobs.run_export_updates(spark, landing, checkpoint, out, max_files=1)
            saved = jobs.save_upserted_orders(orders, out, orders_root)
            dimension = jobs.save_scd2_dimension(initial, out, dim_root, dimensions.TRACKED_COLUMNS)
    expected = rows(changes.scd1_upsert_updates(spark, odd))
    assert rows(saved) == expected == rows(jobs.upserted_order_table(orders, out))
    columns = [*ORDER_COLUMNS, "is_current", "effective_ts", "expiry_ts"]
    expected = rows(dimensions.applied_dimension(spark, odd), columns)
    assert rows(dimension, columns) == expected
    assert rows(jobs.scd2_dimension(initial, out, dimensions.TRACKED_COLUMNS), columns) == expected

    jobs.save_upserted_orders(orders, out, orders_root)  # no new batches
    assert [r.operation for r in snap.snapshot_history(spark, orders_root).collect()] == ["FOLD 5", "FOLD 2", "FOLD -1"]


def test_status_counts_do_not_depend_on_arrival(spark, odd, pieces, tmp_path):
    found = []
    for name, order in [("up", pieces), ("down", pieces[::-1]), ("once", [read_order_updates(spark, odd)])]:
        landing, checkpoint, out = (str(tmp_path / name / n) for n in "lco")
        for i, piece in enumerate(order):
            piece.coalesce(1).write.parquet(f"{landing}/part={i}")
        jobs.run_status_counts(spark, landing, checkpoint, out, max_files=1)
        found.append(rows(jobs.status_counts_per_day(spark, out)))
    assert found[0] == found[1] == found[2] != []


def test_export_files_that_arrived_together_share_a_micro_batch(spark, tmp_path):
    landing, checkpoint, out = (tmp_path / n for n in "lco")
    landing.mkdir()
    for names in (["a", "b", "c", "d"], ["e"]):
        for name in names:
            (landing / f"{name}.csv").write_text(f"no order line {name}\n")  # made up for the test
        jobs.run_export_ingest(spark, str(landing), str(checkpoint), str(out))
    records = spark.read.parquet(str(out / "quarantine"))
    assert {r.batch_id: r.n for r in records.groupBy("batch_id").agg(F.count("*").alias("n")).collect()} == {0: 4, 1: 1}
