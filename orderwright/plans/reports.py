"""Report jobs over the order table, each a single aggregation after the roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderwright.operators import reports as rep
from orderwright.operators.ordering import random_rows
from orderwright.plans.cleaning import order_table
from orderwright.sources.tables import read_delivery_promises


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total payment per province, highest total first."""
    return rep.revenue_by_city(order_table(spark, data_dir))


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per cancellation reason (no status filter)."""
    return rep.cancellations_by_reason(order_table(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 recipient names with the most orders."""
    return rep.top_customers(order_table(spark, data_dir), 20)


def orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per year of the order date, latest first."""
    return rep.orders_by_year(order_table(spark, data_dir))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour of creation."""
    return rep.orders_by_hour(order_table(spark, data_dir))


def top_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used payment methods."""
    return rep.top_payment_methods(order_table(spark, data_dir), 10)


def payment_vs_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payment against total discount, one point per order."""
    return rep.payment_vs_discount(order_table(spark, data_dir))


def refunds_by_initiator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per failed-delivery / return initiator."""
    return rep.refunds_by_initiator(order_table(spark, data_dir))


def refund_share_by_initiator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all orders per failed-delivery / return initiator."""
    return rep.refunds_by_initiator(order_table(spark, data_dir), share=True)


def orders_by_month_plus_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders grouped by the text of month number plus year number."""
    return rep.orders_by_month_plus_year(order_table(spark, data_dir))


def deliveries_month_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month, zero-filled order counts for 2020, 2021 and 2022."""
    return rep.deliveries_month_by_year(order_table(spark, data_dir))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar month of creation."""
    return rep.orders_by_month(order_table(spark, data_dir))


def cancellation_rate_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders canceled per payment method."""
    return rep.cancellation_rate_by_payment_method(order_table(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, gross and net payment per order date."""
    return rep.daily_revenue(order_table(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone-based customer key: orders, spend, first/last order, provinces."""
    return rep.customer_order_summary(order_table(spark, data_dir))


def random_order_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Two orders drawn at random (repeatable with the seed) as a small merge source."""
    return random_rows(order_table(spark, data_dir), 2, seed=seed, key="source_order_id")


def delivery_lead_time_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from creation to delivery per province, for delivered orders."""
    from orderwright.functions.dates import hours_between
    orders = order_table(spark, data_dir)
    delivered = orders.where(
        (F.col("status") == "delivered") & F.col("created_at").isNotNull()
        & (F.col("delivered_date") >= F.lit("2001-01-01").cast("timestamp")))
    hours = hours_between("delivered_date", "created_at")
    return delivered.groupBy("city").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"))


def delivery_sla_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered orders within their promised days, per province and delivery type."""
    return rep.delivery_sla(order_table(spark, data_dir), read_delivery_promises(spark, data_dir))
