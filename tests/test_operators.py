"""Operators on small hand-built rows, including the awkward ones."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from orderwright.operators import merge as mg
from orderwright.operators import scd
from orderwright.operators.cleaning import missing_required, prepare_lines
from orderwright.operators.rollup import clean_orders
from orderwright.schemas import ORDER_LINE_SCHEMA, ORDER_SCHEMA
from orderwright.sources import snapshots as snap

OPEN = datetime(9999, 12, 31, 23, 59, 59, 999000)


def lines(spark, rows):
    """Order lines from partial dicts; unspecified columns are null."""
    full = [tuple(r.get(f.name) for f in ORDER_LINE_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, ORDER_LINE_SCHEMA)


EDGE_LINES = [
    dict(orderItemId=10, orderNumber=1, deliveryType="standard", createTime="05 Mar 2021 07:08",
         updateTime="28 Jan 2022 09:00", deliveredDate="01 Feb 2022 10:00", billingPhone=912345678,
         unitPrice=100000, sellerDiscountTotal=-5000, shippingFee=2000, status="delivered"),
    dict(orderItemId=11, orderNumber=1, deliveryType="standard", createTime="05 Mar 2021 07:08",
         updateTime="02 Feb 2022 09:00", billingPhone=912345678, status="canceled"),
    dict(orderItemId=12, orderNumber=2, deliveryType="nan", createTime="31 Dec 2020 23:59",
         updateTime="31 Dec 2020 23:59", deliveredDate="NaT", billingPhone=84123456789,
         unitPrice=50000, sellerDiscountTotal=0, shippingFee=1000),
    dict(orderItemId=13, orderNumber=3, createTime="05 Mar 2021 07:08", unitPrice=1,
         sellerDiscountTotal=0, shippingFee=1, status="shipped"),
    dict(orderItemId=14, orderNumber=4, deliveryType="standard", unitPrice=1,
         sellerDiscountTotal=0, shippingFee=1, status="shipped"),
    dict(orderItemId=15, deliveryType="standard", createTime="05 Mar 2021 07:08", unitPrice=1,
         sellerDiscountTotal=0, shippingFee=1, status="shipped"),
]


def by_key(df, key="source_order_id"):
    return {r[key]: r for r in df.collect()}


def test_clean_orders_edge_rows(spark):
    orders = clean_orders(lines(spark, EDGE_LINES))
    assert orders.schema == ORDER_SCHEMA
    got = by_key(orders)
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert (one.status, one.Total_payment, one.Total_discount, one.phone) == \
        ("delivered", 260500, -33000, "0912345678")
    # Text maxima: '28 Jan' beats '02 Feb', the sentinel beats '01 Feb'.
    assert one.updated_at == datetime(2022, 1, 28, 9, 0)
    assert one.delivered_date == datetime(2000, 1, 1, 0, 0)
    assert one.date_key == date(2021, 3, 5)
    assert (two.status, two.Total_payment, two.Total_discount, two.phone) == \
        ("", 51000, 0, "8412345678")
    assert two.updated_at == datetime(2020, 12, 31, 23, 59)
    assert two.delivered_date is None
    assert one.purchase_order_id != two.purchase_order_id
    assert all(one[c] is None for c in ("state", "year", "month", "day", "source_name"))


def test_clean_orders_options(spark):
    raw = lines(spark, EDGE_LINES)
    parsed = by_key(clean_orders(raw, parse_first=True))
    assert parsed[1].updated_at == datetime(2022, 2, 2, 9, 0)
    assert parsed[1].delivered_date == datetime(2022, 2, 1, 10, 0)
    assert set(by_key(clean_orders(raw, null_tokens=["nan", "NaN", "NaT"]))) == {1}
    assert by_key(clean_orders(raw, net=True))[1].Total_payment == 260500 - 33000


def test_surrogate_key_is_stable_and_uuid_shaped(spark):
    raw = lines(spark, EDGE_LINES)
    a = by_key(clean_orders(raw))
    b = by_key(clean_orders(raw.repartition(3)))
    assert {k: r.purchase_order_id for k, r in a.items()} == \
        {k: r.purchase_order_id for k, r in b.items()}
    pid = a[1].purchase_order_id
    assert len(pid) == 36 and pid[14] == "3" and pid[19] in "89ab"


def test_rejects_and_kept_lines_partition_the_input(spark):
    raw = lines(spark, EDGE_LINES)
    rejects = missing_required(raw).collect()
    assert sorted((r.orderItemId, r.missing) for r in rejects) == \
        [(13, "deliveryType"), (14, "createTime"), (15, "orderNumber")]
    assert prepare_lines(raw).count() + len(rejects) == raw.count()


KV = "k long, v string"


def rows_of(df):
    return sorted(((r[0], r[1]) for r in df.collect()), key=lambda x: (x[0] is None, x[0] or 0, x[1]))


def test_merges_follow_null_key_rules(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], KV)
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], KV)
    assert rows_of(mg.merge_sync(target, source, "k")) == [(2, "B"), (3, "C"), (None, "N")]
    assert rows_of(mg.upsert(target, source, "k")) == \
        [(1, "a"), (2, "B"), (3, "C"), (None, "N"), (None, "n")]
    assigned = mg.merge_assign(target, source, "k", update={"v": "No refund"},
                               insert={"v": "Loading..."})
    assert rows_of(assigned) == [(1, "a"), (2, "No refund"), (None, "Loading..."),
                                 (None, "Loading..."), (None, "n")]


def test_merge_fails_when_a_target_row_matches_two_source_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    source = spark.createDataFrame([(2, "B"), (2, "X"), (3, "C")], KV)
    with pytest.raises((SparkRuntimeException, PythonException), match="merge conflict"):
        mg.merge_sync(target, source, "k").collect()


def test_upsert_twice_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    source = spark.createDataFrame([(2, "B"), (3, "C")], KV)
    once = mg.upsert(target, source, "k")
    assert rows_of(mg.upsert(once, source, "k")) == rows_of(once)


def test_update_where_touches_only_exact_matches(spark):
    df = spark.createDataFrame([(1, "delivered", "x"), (2, "Delivered", "y"), (3, None, "z")],
                               "id long, status string, note string")
    out = mg.update_where(df, F.col("status") == "delivered", {"note": "done"})
    assert sorted((r.id, r.note) for r in out.collect()) == [(1, "done"), (2, "y"), (3, "z")]


DIM = "source_order_id long, status string"


def test_scd2_apply_closes_and_opens_versions(spark):
    dim = scd.scd2_init(spark.createDataFrame([(1, "shipped"), (2, "shipped"), (3, None)], DIM))
    changes = spark.createDataFrame(
        [(1, "delivered", datetime(2022, 6, 1)), (3, None, datetime(2022, 6, 1)),
         (4, "shipped", datetime(2022, 6, 1))],
        DIM + ", t timestamp")
    out = scd.scd2_apply(dim, changes, "source_order_id", "t")
    got = sorted((r.source_order_id, r.status, r.is_current, r.effective_ts, r.expiry_ts)
                 for r in out.collect())
    jan, jun = datetime(2022, 1, 1), datetime(2022, 6, 1)
    assert got == [(1, "delivered", 1, jun, OPEN), (1, "shipped", 0, jan, jun),
                   (2, "shipped", 1, jan, OPEN), (3, None, 1, jan, OPEN),
                   (4, "shipped", 1, jun, OPEN)]
    assert scd.scd2_current(out).count() == 4
    assert scd.scd2_problems(out, "source_order_id").count() == 0
    # Applying the same changes again changes nothing.
    again = scd.scd2_apply(out, changes, "source_order_id", "t")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    as_of = scd.scd2_as_of(out, "2022-03-01 00:00:00").collect()
    assert sorted((r.source_order_id, r.status) for r in as_of) == \
        [(1, "shipped"), (2, "shipped"), (3, None)]


def test_scd2_apply_rejects_changes_older_than_the_current_version(spark):
    dim = scd.scd2_init(spark.createDataFrame([(1, "shipped")], DIM))
    early = spark.createDataFrame([(1, "delivered", datetime(2021, 6, 1))], DIM + ", t timestamp")
    with pytest.raises(Exception, match="not later"):
        scd.scd2_apply(dim, early, "source_order_id", "t").collect()


def test_scd2_problems_finds_each_kind(spark):
    def t(month):
        return datetime(2022, month, 1)

    rows = [(1, 1, t(1), OPEN), (1, 1, t(2), OPEN),          # many_current, overlap
            (2, 0, t(1), t(2)),                              # no_current
            (3, 1, t(3), t(3)),                              # empty_interval + open_expired
            (4, 0, t(1), t(3)), (4, 1, t(3), OPEN)]          # fine
    dim = spark.createDataFrame(rows, "source_order_id long, is_current int, "
                                      "effective_ts timestamp, expiry_ts timestamp")
    got = sorted((r.source_order_id, r.problem) for r in
                 scd.scd2_problems(dim, "source_order_id").collect())
    assert got == [(1, "many_current"), (1, "overlap"), (2, "no_current"),
                   (3, "empty_interval"), (3, "open_expired")]


def test_scd3_keeps_previous_status_only_on_change(spark):
    dim = scd.scd3_init(spark.createDataFrame([(1, "shipped"), (2, "shipped"), (3, None)], DIM))
    changes = spark.createDataFrame(
        [(1, "delivered", datetime(2022, 6, 1)), (3, None, datetime(2022, 6, 1)),
         (4, "shipped", datetime(2022, 6, 1)), (2, "returned", datetime(2022, 6, 2)),
         (2, "returned", datetime(2022, 6, 3))],
        DIM + ", t timestamp")
    out = scd.scd3_apply(dim, changes, "source_order_id", "t")
    got = sorted((r.source_order_id, r.status, r.previous_status) for r in out.collect())
    assert got == [(1, "delivered", "shipped"), (2, "returned", "shipped"), (3, None, None),
                   (4, "shipped", None)]


def test_snapshots_versions_history_and_time_travel(spark, tmp_path):
    root = str(tmp_path / "orders")
    df = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    snap.snapshot_write(df, root, "WRITE", ts="2023-09-13 12:00", create=True)
    with pytest.raises(snap.TableExistsError):
        snap.snapshot_write(df, root, "WRITE", create=True)
    snap.snapshot_write(df.where("k = 1"), root, "UPDATE", ts="2023-09-14 08:00")
    assert snap.snapshot_as_of_time(spark, root, "2023-09-14").count() == 2
    assert snap.snapshot_as_of_time(spark, root, "2023-09-14 08:00").count() == 1
    assert snap.snapshot_as_of_time(spark, root, "2030-01-01").count() == 1
    with pytest.raises(snap.VersionNotFoundError):
        snap.snapshot_as_of_time(spark, root, "2023-09-01")
    with pytest.raises(snap.VersionNotFoundError):
        snap.snapshot_as_of_version(spark, root, 7)
    # An interrupted write stays invisible; the rerun completes it exactly once.
    snap.stage_version(df, root)
    assert snap.snapshot_latest(spark, root).count() == 1
    snap.snapshot_write(df, root, "DELETE", ts="2023-09-15 08:00")
    hist = [(r.version, r.operation, r.num_rows) for r in snap.snapshot_history(spark, root).collect()]
    assert hist == [(2, "DELETE", 2), (1, "UPDATE", 1), (0, "WRITE", 2)]
    assert snap.snapshot_as_of_version(spark, root, 0).count() == 2


def test_diff_rows(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], KV)
    new = spark.createDataFrame([(2, "B"), (3, None), (4, "d")], KV)
    got = sorted((r.k, r.change) for r in mg.diff_rows(old, new, "k").collect())
    assert got == [(1, "deleted"), (2, "updated"), (4, "inserted")]



def test_daily_export_job_matches_one_pass_backfill(spark, tmp_path, sf001):
    from orderwright.operators.feed import export_batches
    from orderwright.plans import dimensions
    from orderwright.sources.tables import read_order_updates
    updates = read_order_updates(spark, sf001)
    # The first eight exports, applied day by day and in one pass.
    exports = sorted(r[0] for r in updates.select("exportedAt").distinct().collect())[:8]
    window = updates.where(F.col("exportedAt") <= F.lit(exports[-1]))
    root = str(tmp_path / "dim")
    initial = dimensions.initial_dimension(spark, sf001)
    snap.snapshot_write(initial, root, "WRITE", create=True)
    for t in exports:
        dimensions.apply_export(spark, root, updates.where(F.col("exportedAt") == F.lit(t)))
    cols = ["source_order_id", "status", "is_current", "effective_ts", "expiry_ts"]
    daily = sorted(tuple(r) for r in snap.snapshot_latest(spark, root).select(*cols).collect())
    one_pass = scd.scd2_apply(initial, export_batches(window), "source_order_id", "exportedAt",
                              compare=dimensions.TRACKED_COLUMNS)
    assert daily == sorted(tuple(r) for r in one_pass.select(*cols).collect())
    assert len(snap.snapshot_history(spark, root).collect()) == len(exports) + 1
    # Applying the last export again changes nothing.
    dimensions.apply_export(spark, root, updates.where(F.col("exportedAt") == F.lit(exports[-1])))
    again = sorted(tuple(r) for r in snap.snapshot_latest(spark, root).select(*cols).collect())
    assert again == daily


def test_failed_merge_leaves_the_versioned_table_unchanged(spark, tmp_path):
    root = str(tmp_path / "t")
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    snap.snapshot_write(target, root, "WRITE", ts="2023-09-13 12:00", create=True)
    source = spark.createDataFrame([(2, "B"), (2, "X")], KV)
    merged = mg.merge_sync(snap.snapshot_latest(spark, root), source, "k")
    with pytest.raises((SparkRuntimeException, PythonException), match="merge conflict"):
        snap.snapshot_write(merged, root, "MERGE", ts="2023-09-16 08:00")
    assert [r.version for r in snap.snapshot_history(spark, root).collect()] == [0]
    assert rows_of(snap.snapshot_latest(spark, root)) == [(1, "a"), (2, "b")]


def test_only_matching_source_rows_are_counted(spark, capsys):
    target, source = (spark.range(n).withColumn("v", F.lit("x")) for n in (2, 1000))
    mg.merge_sync(target, source, "id", null_keys=False).explain("formatted")
    plan = capsys.readouterr().out
    tree = plan[:plan.index("(1) ")]
    assert 0 < tree.index("HashAggregate") < tree.index("LeftSemi" if "LeftSemi" in tree else "SortMergeJoin")


@pytest.mark.parametrize("change", [mg.merge_sync, mg.upsert])
def test_repeated_source_rows_conflict_only_where_a_target_row_matches(spark, change):
    target = spark.createDataFrame([(1, "old"), (2, "old"), (None, "old")], "k int, v string")
    several = [(3, "new"), (3, "newer"), (1, "new")]
    kept = [] if change is mg.merge_sync else [(2, "old"), (None, "old")]
    merged = change(target, spark.createDataFrame(several, "k int, v string"), "k")
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(several + kept, key=str)
    with pytest.raises(SparkRuntimeException, match="merge conflict"):
        change(target, spark.createDataFrame(several + [(1, "newer")], "k int, v string"), "k").count()
