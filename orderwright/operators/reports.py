"""Reports over the order table and the order lines.

Each report is one aggregation: Spark combines per partition before the shuffle, so a
hot group (one province or one reseller holding a large share of orders) costs one
partial row per task, not a skewed reducer. Group keys compare text exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from orderwright.functions.dates import case_flag, format_month, hours_between, month_plus_year
from orderwright.functions.text import is_blank
from orderwright.operators.ordering import top_k
from orderwright.schemas import CANCELED_STATUS


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per distinct value of ``col``; null forms its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def cancellations_by_reason(orders: DataFrame) -> DataFrame:
    """Orders per cancellation reason, all statuses (uncancelled orders form the '' group)."""
    return value_counts(orders, "Cancellation_reason", "number")


def top_customers(orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` recipient names with the most orders; ties by name, null first."""
    counts = value_counts(orders, "customer_name", "number")
    return top_k(counts, "number", n, [F.col("customer_name").asc_nulls_first()])


def revenue_by_city(orders: DataFrame) -> DataFrame:
    """Order count and total payment per province, highest total first."""
    return (orders.groupBy("city")
            .agg(F.count(F.lit(1)).alias("Summarize"), F.sum("Total_payment").alias("total"))
            .orderBy(F.col("total").desc_nulls_last(), F.col("city").asc_nulls_first()))


def orders_by_year(orders: DataFrame) -> DataFrame:
    """Orders per year of ``date_key``, latest year first (null year last)."""
    return (orders.groupBy(F.year("date_key").alias("Order_by_year"))
            .agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("Order_by_year").desc()))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders per hour of creation; hours without orders are absent."""
    return (orders.groupBy(F.hour("created_at").alias("Hour_order"))
            .agg(F.count(F.lit(1)).alias("number_order"))
            .orderBy(F.col("Hour_order").asc()))


def top_payment_methods(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` payment methods used by the most orders; ties by method."""
    counts = value_counts(orders, "Payment_method", "total")
    return top_k(counts, "total", n, [F.col("Payment_method").asc_nulls_first()])


def payment_vs_discount(orders: DataFrame) -> DataFrame:
    """One point per order: total payment against total discount."""
    return orders.select("Total_payment", "Total_discount")


def refunds_by_initiator(orders: DataFrame, share: bool = False) -> DataFrame:
    """Orders per initiator of a failed delivery or return; with ``share``, their fraction.

    The share divides by the total order count taken with a window over the (tiny)
    aggregated result, not a join.
    """
    counts = value_counts(orders, "Refund_status", "number")
    if not share:
        return counts
    from pyspark.sql import Window
    total = F.sum("number").over(Window.partitionBy())
    return counts.withColumn("share", F.col("number") / total)


def orders_by_month_plus_year(orders: DataFrame) -> DataFrame:
    """Orders grouped by the text of month plus year (months of different years collide)."""
    return (orders.groupBy(month_plus_year("created_at").alias("Month_order"))
            .agg(F.count(F.lit(1)).alias("number_order"))
            .orderBy(F.col("Month_order").asc()))


def deliveries_month_by_year(orders: DataFrame, years: Sequence[int] = (2020, 2021, 2022)
                             ) -> DataFrame:
    """Per delivery month, one zero-filled order count column per delivery year."""
    year = F.year("delivered_date")
    aggs: list[Column] = [F.sum(case_flag(year == F.lit(y))).cast("long").alias(f"sum_order_{y}")
                          for y in years]
    return orders.groupBy(F.month("delivered_date").alias("month")).agg(*aggs)


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Orders per ``yyyy-MM`` of creation, in month order."""
    return (orders.groupBy(format_month("created_at").alias("orders_per_month"))
            .agg(F.count(F.lit(1)).alias("number"))
            .orderBy(F.col("orders_per_month").asc()))


def cancellation_rate_by_payment_method(orders: DataFrame) -> DataFrame:
    """Orders, canceled orders and their share per payment method."""
    canceled = F.count_if(F.col("status") == F.lit(CANCELED_STATUS))
    return (orders.groupBy("Payment_method")
            .agg(F.count(F.lit(1)).alias("orders"), canceled.alias("canceled"))
            .withColumn("rate", F.col("canceled") / F.col("orders")))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, gross and net payment per order date."""
    return (orders.groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("Total_payment").alias("gross"),
                 F.sum(F.col("Total_payment") + F.col("Total_discount")).alias("net"))
            .orderBy("date_key"))


def null_report(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls, exact missing-value tokens and blank texts.

    One pass over the table computes every count (a single global aggregation), and the
    one-row result is unpivoted to one row per column.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if f.name in string_cols:
            aggs.append(F.count_if(c.isin(list(tokens))).alias(f"t{i}"))
            aggs.append(F.count_if(is_blank(c)).alias(f"b{i}"))
        else:
            aggs += [F.lit(0).cast("long").alias(f"t{i}"), F.lit(0).cast("long").alias(f"b{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                     F.col(f"t{i}").alias("tokens"), F.col(f"b{i}").alias("blanks"))
            for i, f in enumerate(df.schema.fields)]
    return (wide.select(F.col("__rows").alias("rows"), F.explode(F.array(*rows)).alias("r"))
            .select("r.column_name", "rows", "r.nulls", "r.tokens", "r.blanks"))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per phone-based customer key: orders, spend, first and last order, provinces."""
    return orders.groupBy("customer_unified_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("Total_payment").alias("total_payment"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
        F.count_distinct("city").alias("provinces"),
    )


def delivery_sla(orders: DataFrame, promises: DataFrame) -> DataFrame:
    """Delivered orders and those within their promised days, per province and delivery type.

    Orders without a promise, a creation time or a real delivery date are left out.
    """
    delivered = orders.where(
        (F.col("status") == "delivered") & F.col("created_at").isNotNull()
        & (F.col("delivered_date") >= F.lit("2001-01-01").cast("timestamp")))
    promised = promises.where(F.col("promisedDays").isNotNull()).select(
        F.col("orderNumber").alias("source_order_id"), "promisedDays")
    on_time = hours_between("delivered_date", "created_at") <= 24 * F.col("promisedDays")
    return (delivered.select("source_order_id", "city", "Shipping_method", "created_at", "delivered_date")
            .join(promised, "source_order_id")
            .groupBy("city", "Shipping_method")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(on_time).alias("on_time"))
            .withColumn("share", F.col("on_time") / F.col("orders")))
