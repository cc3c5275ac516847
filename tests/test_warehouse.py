"""The nightly run, the ledger, shared order lines, daily backlogs and repeat purchases."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderwright.operators import feed, reports, scd
from orderwright.operators.merge import upsert
from orderwright.operators.rollup import clean_orders
from orderwright.operators.scd import scd2_counts_by_day
from orderwright.plans import analytics, dimensions, sharing, warehouse
from orderwright.plans.cleaning import order_table
from orderwright.plans.ingest import ingest_export_lines
from orderwright.schemas import ORDER_KEY, ORDER_LINE_COLUMNS
from orderwright.sources.tables import read_order_lines, read_order_updates


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backlog_counts_orders_day_by_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {(r.day, r.status): r.orders for r in dimensions.order_backlog_by_day(spark, data_dir).collect()}
    versions = dimensions.applied_dimension(spark, data_dir).select(
        "status", F.unix_micros("effective_ts").alias("start"), F.unix_micros("expiry_ts").alias("end")).collect()
    last = read_order_updates(spark, data_dir).agg(F.max(F.to_date("exportedAt"))).first()[0]
    day, expected = date(2022, 1, 1), Counter()
    while day <= last:
        midnight = (datetime.combine(day + timedelta(1), datetime.min.time()) - datetime(1970, 1, 1)) // timedelta(
            microseconds=1)
        expected.update((day, v.status) for v in versions if v.start < midnight <= v.end)
        day += timedelta(1)
    assert found == dict(expected)


def test_backlog_of_versions_within_a_day_and_around_midnight(spark):
    times = [("a", "2022-01-01 00:00:00", "2022-01-03 00:00:00"), ("b", "2022-01-03 00:00:00", "2022-01-03 09:00:00"),
             (None, "2022-01-03 09:00:00", "9999-12-31 00:00:00"), ("a", "2021-12-01 05:00:00", "2022-01-01 05:00:00")]
    dim = spark.createDataFrame(times, "status string, a string, b string").selectExpr(
        "status", "cast(a as timestamp) effective_ts", "cast(b as timestamp) expiry_ts")
    found = rows(scd2_counts_by_day(dim, "status", date(2022, 1, 1), date(2022, 1, 4)))
    days = [date(2022, 1, d) for d in range(1, 5)]
    assert found == [(days[0], "a", 1), (days[1], "a", 1), (days[2], None, 1), (days[3], None, 1)]


@pytest.mark.parametrize("ts", ["2022-01-01 12:00:00", "2022-09-14 00:00:00", "2030-01-01 00:00:00"])
def test_past_dimension_equals_one_built_from_earlier_exports(spark, odd, ts):
    earlier = read_order_updates(spark, odd).where(F.col("exportedAt") <= F.lit(ts).cast("timestamp"))
    expected = scd.scd2_apply(dimensions.initial_dimension(spark, odd), feed.export_batches(earlier), ORDER_KEY,
                              "exportedAt", compare=dimensions.TRACKED_COLUMNS)
    assert rows(dimensions.scd2_as_of_export(spark, odd, ts)) == rows(expected)


def all_lines(spark, data_dir):
    return read_order_lines(spark, data_dir).unionByName(
        ingest_export_lines(spark, data_dir).select(*ORDER_LINE_COLUMNS))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_counts_each_line_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    listed = defaultdict(list)
    columns = ["orderItemId", "status", "createTime", "unitPrice", "sellerDiscountTotal", "shippingFee"]
    for r in all_lines(spark, data_dir).select(*columns).collect():
        listed[r.orderItemId].append((0, r))
    for r in read_order_updates(spark, data_dir).select(*columns, F.unix_micros("exportedAt").alias("at")).collect():
        listed[r.orderItemId].append((r.at, r))
    listed.pop(None, None)

    def month(text):
        try:
            return datetime.strptime(text, "%d %b %Y %H:%M") if len(text) == 17 else None
        except (TypeError, ValueError):
            return None

    expected = defaultdict(lambda: [0, 0, 0, 0])
    for listings in listed.values():
        newest = max(at for at, _ in listings)
        status = max((r.status.lower() for at, r in listings if at == newest and r.status is not None), default=None)
        created = min(filter(None, (month(r.createTime) for _, r in listings)), default=None)
        sums = expected[created and created.strftime("%Y-%m"), status]
        sums[0] += 1
        for i, (name, default) in enumerate([("unitPrice", 155000), ("sellerDiscountTotal", -28000), ("shippingFee", 3500)], 1):
            sums[i] += max((r[name] for _, r in listings if r[name] is not None), default=default)
    found = {(r.month, r.status): [r.lines, r.sales, r.discount, r.shipping]
             for r in warehouse.monthly_sales_ledger(spark, data_dir).collect()}
    assert found == dict(expected)


@pytest.mark.parametrize("key", [b"a test key", b"long " * 40])
def test_pseudonyms_are_keyed_hashes(spark, odd, key):
    def token(kind, value):
        return None if value is None else hmac.new(key, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()

    lines = read_order_lines(spark, odd)
    shared = sharing.pseudonymize(lines, key)
    found = Counter((r.orderItemId, r.phone_token, r.email_token) for r in shared.collect())
    expected = Counter()
    for r in lines.collect():
        email = r.customerEmail and r.customerEmail.strip(" ").lower()
        expected[r.orderItemId, token("phone", r.billingPhone), token("email", None if email in ("", "nan") else email)] += 1
    assert found == expected
    assert not {"customerName", "customerEmail", "billingPhone", "shippingAddress", "sellerNote"} & set(shared.columns)
    plan = shared._jdf.queryExecution().toString()
    assert key.decode()[:10] not in plan and bytes(b ^ 0x36 for b in key[:8]).hex() not in plan.lower()


def test_secret_key_is_kept_or_given(spark, monkeypatch):
    monkeypatch.delenv(sharing.KEY_VARIABLE, raising=False)
    assert sharing.secret_key(spark) == sharing.secret_key(spark)
    monkeypatch.setenv(sharing.KEY_VARIABLE, "given")
    assert sharing.secret_key(spark) == b"given"


def test_repurchase_model_ranks_customers(spark, sf01):
    scored = {r.customer_unified_key: r.p_repurchase for r in analytics.repurchase_model(spark, sf01).collect()}
    orders = order_table(spark, sf01).where("customer_unified_key is not null and created_at is not null")
    known = {r[0] for r in orders.where("created_at < '2023-07-01'").select("customer_unified_key").collect()}
    again = {r[0] for r in orders.where("created_at >= '2023-07-01' and created_at < '2024-01-01'")
             .select("customer_unified_key").collect()}
    assert set(scored) == known and all(0 <= p <= 1 for p in scored.values())
    yes = [scored[c] for c in known & again]
    no = [scored[c] for c in known - again]
    better = sum((y > n) + 0.5 * (y == n) for y in yes for n in no)
    assert better / (len(yes) * len(no)) > 0.55
