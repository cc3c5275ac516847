"""Column functions on single values, including the awkward ones."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderwright.functions import (
    case_flag,
    fold_name,
    format_month,
    hours_between,
    is_blank,
    month_plus_year,
    name_based_uuid,
    normalize_email,
    pad_phone,
    parse_export_time,
    parse_long_date,
    total_payment,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize("value,expected", [
    ("05 Mar 2021 07:08", datetime(2021, 3, 5, 7, 8)),
    ("5 Mar 2021 07:08", None),          # one-digit day
    ("2021-03-05 07:08", None),
    ("05/03/2021 07:08", None),
    ("31 Feb 2021 10:00", None),         # no such day
    ("01 Jan 2000 00:00", datetime(2000, 1, 1)),
    (None, None),
])
def test_parse_export_time(spark, value, expected):
    assert one(spark, parse_export_time("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("5 March 2021", datetime(2021, 3, 5)),
    ("28 December 2020", datetime(2020, 12, 28)),
    ("5 march 2021", None),
    ("30 February 2021", None),
    ("05 Mar 2021 07:08", None),
    ("5 March 2021 ", None),
])
def test_parse_long_date(spark, value, expected):
    assert one(spark, parse_long_date("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    (912345678, "0912345678"), (84123456789, "8412345678"), (None, None), (7, "0000000007")])
def test_pad_phone_restores_zeros_and_cuts(spark, value, expected):
    assert one(spark, pad_phone("v"), value, "v long") == expected


def test_pad_phone_without_truncation(spark):
    assert one(spark, pad_phone("v", truncate=False), 84123456789, "v long") == "84123456789"


def test_month_plus_year_collides(spark):
    feb21 = one(spark, month_plus_year("v"), datetime(2021, 2, 1), "v timestamp")
    jan22 = one(spark, month_plus_year("v"), datetime(2022, 1, 1), "v timestamp")
    assert feb21 == jan22 == "2023"
    assert one(spark, format_month("v"), datetime(2021, 2, 1), "v timestamp") == "2021-02"


def test_hours_between_is_fractional_and_signed(spark):
    df = spark.createDataFrame([(datetime(2022, 1, 1, 10, 30), datetime(2022, 1, 1, 8, 0))],
                               "a timestamp, b timestamp")
    assert df.select(hours_between("a", "b")).first()[0] == 2.5
    assert df.select(hours_between("b", "a")).first()[0] == -2.5


def test_case_flag_counts_unknown_as_zero(spark):
    assert one(spark, case_flag(F.col("v") == 1), None, "v int") == 0
    assert one(spark, case_flag(F.col("v") == 1), 1, "v int") == 1


@pytest.mark.parametrize("value,expected", [
    ("", True), ("   ", True), ("\t\n", True), (" ", True), (" x ", False), (None, None)])
def test_is_blank(spark, value, expected):
    assert one(spark, is_blank("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("  Thành  phố  Bạch Lam ", "thanh pho bach lam"),
    ("THÀNH PHỐ BẠCH LAM", "thanh pho bach lam"),
    ("Tỉnh Đông", "tinh dong"),
    ("Thanh pho Bach Lam", "thanh pho bach lam"),
    (None, None),
])
def test_fold_name(spark, value, expected):
    # The decomposed spelling must fold the same way as the composed one.
    assert one(spark, fold_name("v"), value) == expected
    if value:
        import unicodedata
        assert one(spark, fold_name("v"), unicodedata.normalize("NFD", value)) == expected


@pytest.mark.parametrize("value,expected", [
    (" U@Example.COM ", "u@example.com"), ("", None), ("NaN", None), ("nan", None), (None, None)])
def test_normalize_email(spark, value, expected):
    assert one(spark, normalize_email("v"), value) == expected


def test_name_based_uuid_is_deterministic_and_distinct(spark):
    df = spark.range(1000).select(name_based_uuid("id").alias("u"))
    assert df.distinct().count() == 1000
    again = spark.range(1000).select(name_based_uuid("id").alias("u"))
    assert sorted(r.u for r in df.collect()) == sorted(r.u for r in again.collect())


def test_total_payment_with_and_without_discount(spark):
    df = spark.createDataFrame([(100, 10, -5)], "p long, f long, d long")
    assert df.select(total_payment("p", "f")).first()[0] == 110
    assert df.select(total_payment("p", "f", "d")).first()[0] == 105


def test_forecasts_of_an_empty_order_table_are_empty(spark):
    from orderwright.operators.models import forecast_backtest, order_volume_forecast
    from orderwright.schemas import ORDER_SCHEMA
    empty = spark.createDataFrame([], ORDER_SCHEMA)
    assert order_volume_forecast(empty).count() == 0
    assert forecast_backtest(empty).count() == 0


def test_cancellation_model_without_history_scores_zero(spark):
    from orderwright.operators.models import cancellation_features, cancellation_model
    from orderwright.schemas import ORDER_SCHEMA
    row = {f.name: None for f in ORDER_SCHEMA.fields}
    row.update(source_order_id=1, created_at=datetime(2023, 5, 1), status="canceled",
               total_unit_price=10, shipping_fee=1, Total_discount=0)
    orders = spark.createDataFrame([tuple(row[f.name] for f in ORDER_SCHEMA.fields)], ORDER_SCHEMA)
    scored = cancellation_model(cancellation_features(orders.selectExpr("*", "1 as line_count"))).collect()
    assert [(r.source_order_id, r.p_cancel) for r in scored] == [(1, 0.0)]
