"""Set-based Spark jobs against straightforward sequential versions on the sample tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderwright.functions.text import fold_name, fold_text
from orderwright.operators import scd
from orderwright.plans import analytics, cleaning, dimensions, reports
from orderwright.plans.cleaning import order_table
from orderwright.schemas import ORDER_COLUMNS
from orderwright.sources import export_files as ef
from orderwright.sources.tables import read_export_lines

HEADER = ",".join(ef.ORDER_LINE_COLUMNS)


def parse_file(lines: list[str]) -> list[tuple[str, bool]]:
    """Character-by-character RFC 4180 record split: (record text, closed) per record."""
    if lines:
        lines = [lines[0].removeprefix("\ufeff")] + lines[1:]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    records, current, inside = [], [], False
    for ln in lines:
        current.append(ln)
        at_field_start, i = not inside, 0
        while i < len(ln):
            ch = ln[i]
            if inside:
                if ch == '"':
                    if i + 1 < len(ln) and ln[i + 1] == '"':
                        i += 1
                    else:
                        inside = False
            else:
                if ch == '"' and at_field_start:
                    inside = True
                at_field_start = ch == ","
            i += 1
        if not inside:
            records.append(("\n".join(current), True))
            current = []
    if current:
        records.append(("\n".join(current), False))
    return records


def split_fields(text: str) -> list[str]:
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, value = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    break
                value.append(text[j])
                j += 1
            k = text.find(",", j + 1)
            end = n if k < 0 else k
            fields.append("".join(value) + text[j + 1:end])
        else:
            k = text.find(",", i)
            end = n if k < 0 else k
            fields.append(text[i:end])
        if end >= n:
            return fields
        i = end + 1


def classify(text: str, closed: bool) -> str:
    if text.strip(" \t\n\x0b\f\r") == "":
        return "blank"
    if text == HEADER:
        return "header"
    if not closed:
        return "invalid"
    fields = split_fields(text)
    if len(fields) != 24:
        return "invalid"
    for name in ef.INTEGER_COLUMNS:
        v = fields[ef.ORDER_LINE_COLUMNS.index(name)]
        if v == "":
            continue
        body = v[1:] if v[:1] in "+-" else v
        if not (body.isascii() and body.isdigit()) or not -2**63 <= int(v) < 2**63:
            return "invalid"
    return "valid"


@pytest.mark.parametrize("folder,chunk", [("sf001", 65_536), ("sf01", 65_536), ("odd", 65_536),
                                          ("sf01", 7), ("odd", 64)])
def test_export_records_match_sequential_parser(spark, request, folder, chunk):
    data_dir = request.getfixturevalue(folder)
    raw = read_export_lines(spark, data_dir).toPandas().sort_values(["file_name", "line_no"])
    expected = []
    for name, g in raw.groupby("file_name"):
        for text, closed in parse_file(list(g["line"])):
            kind = classify(text, closed)
            fields = tuple(split_fields(text)) if kind == "valid" else None
            expected.append((name, text, kind, fields))
    got = ef.parse_export_lines(read_export_lines(spark, data_dir), chunk).select(
        "file_name", "text", "kind", "fields").collect()
    got = [(r.file_name, r.text, r.kind, tuple(r.fields) if r.kind == "valid" else None)
           for r in got]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _apply_sequentially(initial: pd.DataFrame, batches: pd.DataFrame) -> set:
    """Type 2 rules, one export at a time."""
    cols = [c for c in ORDER_COLUMNS if c != "purchase_order_id"]
    open_end = pd.Timestamp("9999-12-31 23:59:59.999")
    current = {r["source_order_id"]: dict(r) for r in initial.to_dict("records")}
    closed = []
    for t, batch in sorted(batches.groupby("exportedAt"), key=lambda kv: kv[0]):
        for r in batch.to_dict("records"):
            k = r["source_order_id"]
            cur = current.get(k)
            if cur is not None and all(_same(cur[c], r[c]) for c in cols):
                continue
            if cur is not None:
                closed.append({**cur, "is_current": 0, "expiry_ts": t})
            current[k] = {**{c: r[c] for c in ORDER_COLUMNS}, "is_current": 1,
                          "effective_ts": t, "expiry_ts": open_end}
    rows = closed + list(current.values())
    return {(r["source_order_id"], r["status"], r["is_current"], _ts(r["effective_ts"]),
             _ts(r["expiry_ts"])) for r in rows}


def _same(a, b) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    return (na and nb) or (not na and not nb and a == b)


def _ts(v):
    return pd.Timestamp(v).tz_localize(None).isoformat() if v is not None else None


def _collect(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scd2_matches_sequential_application(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    initial = _collect(scd.scd2_init(cleaning.order_table(spark, data_dir)))
    batches = _collect(dimensions.export_batches(spark, data_dir))
    expected = _apply_sequentially(initial, batches)
    got = {(r.source_order_id, r.status, r.is_current, _ts(r.effective_ts), _ts(r.expiry_ts))
           for r in dimensions.applied_dimension(spark, data_dir).collect()}
    assert got == expected
    assert dimensions.scd2_integrity_check(spark, data_dir).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scd3_matches_sequential_application(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    state = {r.source_order_id: (r.status, None)
             for r in cleaning.order_table(spark, data_dir).collect()}
    batches = _collect(dimensions.export_batches(spark, data_dir))
    for _, batch in sorted(batches.groupby("exportedAt"), key=lambda kv: kv[0]):
        for r in batch.to_dict("records"):
            k, status = r["source_order_id"], r["status"]
            if k not in state:
                state[k] = (status, None)
            else:
                old, prev = state[k]
                state[k] = (status, old if not _same(old, status) else prev)
    got = {r.source_order_id: (r.status, r.previous_status)
           for r in dimensions.scd3_apply_updates(spark, data_dir).collect()}
    assert got == state


def _components(orders) -> dict[int, int]:
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    for r in orders:
        node = ("o", r.source_order_id)
        find(node)
        if r.customer_unified_key is not None:
            union(node, ("p", r.customer_unified_key))
        if r.email is not None:
            e = r.email.strip(" \t\n\x0b\f\r").lower()
            if e not in ("", "nan"):
                union(node, ("e", e))
    groups = defaultdict(list)
    for r in orders:
        groups[find(("o", r.source_order_id))].append(r.source_order_id)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_clusters_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = cleaning.order_table(spark, data_dir).select(
        "source_order_id", "customer_unified_key", "email").collect()
    expected = _components(orders)
    got = {r.source_order_id: (r.cluster_id, r.cluster_size)
           for r in analytics.identity_clusters(spark, data_dir).collect()}
    assert got == expected


def _rank_ok(values: list, q: float, v) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approximate_jobs_stay_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = cleaning.order_table(spark, data_dir).collect()
    exact = defaultdict(set)
    for r in orders:
        if r.created_at is not None and r.customer_unified_key is not None:
            exact[r.created_at.strftime("%Y-%m")].add(r.customer_unified_key)
    for r in analytics.approx_distinct_customers_by_month(spark, data_dir).collect():
        truth = len(exact.get(r.month, ()))
        assert abs(r.customers_estimate - truth) <= 0.05 * truth
    by_city = defaultdict(list)
    for r in orders:
        by_city[r.city].append(r.Total_payment)
    for r in analytics.approx_payment_quartiles_by_city(spark, data_dir).collect():
        vals = by_city[r.city]
        assert r.orders == len(vals)
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, q, v)


def test_order_profile_statistics(spark, sf01):
    prof = {r.summary: r for r in cleaning.order_profile(spark, sf01).collect()}
    pdf = cleaning.order_table(spark, sf01).select("Total_payment", "customer_unified_key").toPandas()
    for col in ("Total_payment", "customer_unified_key"):
        s = pdf[col].dropna().astype(float)
        assert prof["count"][col] == len(s)
        assert prof["min"][col] == s.min() and prof["max"][col] == s.max()
        assert math.isclose(prof["mean"][col], s.mean(), rel_tol=1e-9)
        assert math.isclose(prof["stddev"][col], s.std(ddof=1), rel_tol=1e-9)
        for q, name in ((0.25, "25%"), (0.5, "50%"), (0.75, "75%")):
            assert _rank_ok(list(s), q, prof[name][col])


def test_normalized_provinces_fold_variants(spark, sf01):
    orders = cleaning.order_table(spark, sf01).select("city", "Total_payment").collect()
    expected = defaultdict(lambda: [0, 0])
    for r in orders:
        key = fold_text(r.city)
        expected[key][0] += 1
        expected[key][1] += r.Total_payment
    got = {r.province: [r.orders, r.total]
           for r in analytics.revenue_by_province_normalized(spark, sf01).collect()}
    assert got == dict(expected)
    assert fold_text("  Thành  phố  Bạch Lam ") == "thanh pho bach lam"
    assert fold_text("Tỉnh Đông") == fold_text("tinh dong")


def test_cancellation_model_ranks_cancellations(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = analytics.cancellation_model(spark, sf01)
    labels = cleaning.order_table(spark, sf01).select(
        "source_order_id", (F.col("status") == "canceled").cast("double").alias("label"),
        F.year("created_at").alias("y"))
    joined = scored.join(labels, "source_order_id")
    n = joined.count()
    assert n == labels.where("y = 2023").count()
    assert joined.where("p_cancel < 0 or p_cancel > 1").count() == 0
    if n >= 1000:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel",
                                            labelCol="label").evaluate(joined)
        assert auc >= 0.60


def test_forecast_covers_each_province_for_four_weeks(spark, sf01):
    fc = analytics.order_volume_forecast(spark, sf01).toPandas()
    assert (fc["forecast_orders"] >= 0).all()
    assert fc.groupby("city")["order_date"].nunique().eq(28).all()
    last = reports.daily_revenue(spark, sf01).agg(F.max("date_key")).first()[0]
    assert fc["order_date"].min() == last + pd.Timedelta(days=1)


def test_cluster_summary_adds_up(spark, sf01):
    orders = cleaning.order_table(spark, sf01)
    summary = analytics.identity_cluster_summary(spark, sf01).collect()
    clusters = {r.source_order_id: r.cluster_id for r in analytics.identity_clusters(spark, sf01).collect()}
    per = defaultdict(lambda: [0, 0, set()])
    for r in orders.select("source_order_id", "Total_payment", "customer_unified_key").collect():
        agg = per[clusters[r.source_order_id]]
        agg[0] += 1
        agg[1] += r.Total_payment
        if r.customer_unified_key is not None:
            agg[2].add(r.customer_unified_key)
    assert {r.cluster_id: (r.orders, r.total_payment, r.phones) for r in summary} == \
        {k: (v[0], v[1], len(v[2])) for k, v in per.items()}


def test_forecast_backtest_reports_each_province(spark, sf01):
    bt = analytics.order_volume_forecast_backtest(spark, sf01).toPandas()
    fc = analytics.order_volume_forecast(spark, sf01).toPandas()
    assert set(bt["city"]) <= set(fc["city"]) and len(bt) > 0
    assert (bt["days"] == 28).all() and (bt["mean_abs_error"] >= 0).all()
    assert (bt["forecast_orders"] >= 0).all()
    placed = (order_table(spark, sf01).where("created_at is not null")
              .select(fold_name("city").alias("city"), F.to_date("created_at").alias("day")).toPandas())
    late = placed[pd.to_datetime(placed["day"]) > pd.to_datetime(placed["day"]).max() - pd.Timedelta(days=28)]
    counts = late["city"].value_counts().to_dict()
    assert {r.city: r.actual_orders for r in bt.itertuples() if r.city} == {
        c: float(counts.get(c, 0)) for c in bt["city"] if c}
