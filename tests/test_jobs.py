"""Jobs that sample, profile or describe order lines and export files."""

from datetime import timedelta

import pytest

from orderwright.plans import cleaning, reports
from orderwright.schemas import ORDER_LINE_COLUMNS
from orderwright.sources import export_files as ef
from orderwright.sources.tables import read_delivery_promises, read_order_lines


@pytest.fixture(scope="module")
def lines(spark):
    """One export file made up for these tests."""
    header = ",".join(ORDER_LINE_COLUMNS)

    def record(**values):
        return ",".join(values.get(c, "") for c in ORDER_LINE_COLUMNS)

    text = [header, record(orderItemId="1", sellerNote="10", status="delivered"), "", header, "1,2,3",
            record(orderItemId="2", sellerNote="2.5", status="7")]
    return spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(text)],
                                 "file_name string, line_no long, line string")


def test_infer_types(lines):
    types = {r.column_name: (r.inferred_type, r.non_empty)
             for r in ef.infer_types(ef.parse_export_lines(lines)).collect()}
    assert list(types) == ORDER_LINE_COLUMNS
    assert types["orderItemId"] == ("bigint", 2)
    assert types["sellerNote"] == ("double", 2)
    assert types["status"] == ("string", 2)
    assert types["sellerSku"] == ("string", 0)


def test_file_report(lines):
    [row] = ef.file_report(ef.parse_export_lines(lines), lines).collect()
    assert (row.physical_lines, row.records, row.valid, row.header_repeats, row.blank) == (6, 3, 2, 1, 1)


def test_random_order_sample(spark, sf001):
    draw = [sorted(r.source_order_id for r in reports.random_order_sample(spark, sf001, seed).collect())
            for seed in (1, 1, 2, 3)]
    assert all(len(set(d)) == 2 for d in draw)
    assert draw[0] == draw[1]
    assert len({tuple(d) for d in draw}) > 1


def test_line_profile(spark, sf001):
    found = {r.summary: r for r in cleaning.line_profile(spark, sf001).collect()}
    rows = read_order_lines(spark, sf001).toPandas()
    rows = rows[rows[["deliveryType", "createTime", "orderNumber"]].notna().all(axis=1)]
    for column in ("billingPhone", "unitPrice", "shippingFee"):
        values = rows[column].dropna()
        for name, value in (("count", len(values)), ("mean", values.mean()), ("stddev", values.std()),
                            ("min", values.min()), ("max", values.max())):
            assert found[name][column] == pytest.approx(value, rel=1e-9)


def test_delivery_sla(spark, sf001):
    promises = {r.orderNumber: r.promisedDays for r in read_delivery_promises(spark, sf001).collect()}
    expected = {}
    for o in cleaning.order_table(spark, sf001).collect():
        days = promises.get(o.source_order_id)
        if o.status != "delivered" or not o.created_at or o.delivered_date.year < 2001 or days is None:
            continue
        counts = expected.setdefault((o.city, o.Shipping_method), [0, 0])
        counts[0] += 1
        counts[1] += o.delivered_date - o.created_at <= timedelta(days=days)
    found = reports.delivery_sla_by_method(spark, sf001).collect()
    assert {(r.city, r.Shipping_method): [r.orders, r.on_time] for r in found} == expected
    assert all(r.share == r.on_time / r.orders for r in found)
    assert 0 < sum(r.on_time for r in found) < sum(r.orders for r in found)
