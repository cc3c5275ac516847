"""Customer and catalogue analytics over the order table and the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from orderwright.functions.dates import format_month
from orderwright.functions.text import fold_name, normalize_email
from orderwright.operators.components import connected_components
from orderwright.operators.ordering import top_k
from orderwright.schemas import ORDER_KEY
from orderwright.session import save_step


def identity_edges(orders: DataFrame) -> DataFrame:
    """(order, identifier) links: the phone-based key and the normalised e-mail of each order."""
    phone = orders.where(F.col("customer_unified_key").isNotNull()).select(
        F.col(ORDER_KEY).alias("node"),
        F.concat(F.lit("p:"), F.col("customer_unified_key").cast("string")).alias("ident"))
    email = orders.select(F.col(ORDER_KEY).alias("node"),
                          normalize_email("email").alias("e")).where(F.col("e").isNotNull())
    email = email.select("node", F.concat(F.lit("e:"), F.col("e")).alias("ident"))
    return phone.unionByName(email).distinct()


def connected_orders(orders: DataFrame) -> DataFrame:
    """Connected components of orders linked through shared identifiers.

    Every order of an identifier is tied to the smallest one, so an identifier of many
    orders gives one edge per order. Returns ``source_order_id, cluster_id`` where
    ``cluster_id`` is the smallest order id of the component; unlinked orders are their
    own component.
    """
    ids = save_step(orders.select(ORDER_KEY, "customer_unified_key", "email"), "order-identities")
    edges = identity_edges(ids)
    smallest = edges.groupBy("ident").agg(F.min("node").alias("low"))
    found = connected_components(edges.join(smallest, "ident").select("node", "low"))
    return (ids.select(F.col(ORDER_KEY).alias("node")).join(found, "node", "left")
            .select(F.col("node").alias(ORDER_KEY), F.coalesce("component", "node").alias("cluster_id")))


def identity_clusters(orders: DataFrame) -> DataFrame:
    """Each order with its customer cluster (smallest order id) and the cluster's size."""
    clusters = connected_orders(orders)
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select(ORDER_KEY, "cluster_id", "cluster_size")


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct phone-based customers per order month (HyperLogLog++)."""
    return (orders.where(F.col("created_at").isNotNull())
            .groupBy(format_month("created_at").alias("month"))
            .agg(F.approx_count_distinct("customer_unified_key", rsd).cast("double")
                 .alias("customers_estimate")))


def approx_payment_quartiles_by_city(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Order count and approximate payment quartiles per province (rank error ~ n/accuracy)."""
    q = F.percentile_approx("Total_payment", [0.25, 0.5, 0.75], accuracy)
    return (orders.groupBy("city").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
            .select("city", "orders", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                    F.col("__q")[2].alias("q3")))


def heavy_hitter_skus(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stock codes with the most order lines.

    Counting every code exactly is one partially aggregated shuffle whose output has one
    row per code, and the top-n runs per task, so exact counts cost no more than a sketch.
    """
    counts = lines.groupBy("sellerSku").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return top_k(counts, "lines_estimate", n, [F.col("sellerSku").asc_nulls_first()])


def repeat_purchase_cohorts(orders: DataFrame) -> DataFrame:
    """Customers per first-order month cohort and months since, for every month with orders.

    Orders shrink first to distinct (customer, month) pairs - a partially aggregated
    shuffle - so a customer holding a large share of orders contributes at most one row
    per month to the per-customer window that finds the cohort.
    """
    pairs = (orders.where(F.col("customer_unified_key").isNotNull() & F.col("created_at").isNotNull())
             .select("customer_unified_key",
                     F.trunc(F.to_date("created_at"), "month").alias("m"))
             .distinct())
    first = F.min("m").over(Window.partitionBy("customer_unified_key"))
    tagged = pairs.withColumn("c", first)
    return (tagged.groupBy(F.date_format("c", "yyyy-MM").alias("cohort"),
                           F.months_between("m", "c").cast("int").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers")))


def revenue_by_province_normalized(orders: DataFrame) -> DataFrame:
    """Order count and payment per province with spelling variants folded together.

    Aggregates by the raw name first, so the Unicode folding (Python, Arrow-batched)
    runs once per distinct spelling instead of once per order.
    """
    by_name = orders.groupBy("city").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("Total_payment").alias("t"))
    folded = by_name.withColumn("province", fold_name("city"))
    return folded.groupBy("province").agg(F.sum("n").cast("long").alias("orders"),
                                          F.sum("t").cast("long").alias("total"))


def identity_cluster_summary(orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per customer cluster: orders, spend, distinct phones, e-mails and provinces, first
    and last order - the size of a buyer behind several identities.

    Clusters join orders on the order key (one row each side per order); the per-cluster
    aggregation combines per task, so one very large cluster is not one task's work.
    """
    tagged = orders.join(clusters.select(ORDER_KEY, "cluster_id"), ORDER_KEY)
    return tagged.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("Total_payment").alias("total_payment"),
        F.count_distinct("customer_unified_key").alias("phones"),
        F.count_distinct(normalize_email("email")).alias("emails"),
        F.count_distinct("city").alias("provinces"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )


def sku_daily_sales(prepared_lines: DataFrame) -> DataFrame:
    """Lines and revenue (sum of unit prices, filled defaults included) per stock code and
    order date, over the lines kept for the roll-up; lines whose creation time does not
    parse fall in a null date."""
    from orderwright.functions.dates import parse_export_time
    day = F.to_date(parse_export_time("createTime"))
    return (prepared_lines.groupBy("sellerSku", day.alias("order_date"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("unitPrice").alias("revenue")))


# Line statuses that mean the item came back or never arrived.
RETURN_STATUSES = ["returned", "failed_delivery"]


def sku_returns_by_reason(prepared_lines: DataFrame) -> DataFrame:
    """Returned or failed-delivery lines per stock code and stated reason (exact text), with
    the share of the code's lines they make up - products that come back, and why.

    One aggregation per stock code and reason, then a second over the small per-code
    result for the code's line total, joined on the code.
    """
    gone = F.col("status").isin(RETURN_STATUSES)
    per_reason = (prepared_lines.where(gone)
                  .groupBy("sellerSku", F.col("buyerFailedDeliveryReason").alias("reason"))
                  .agg(F.count(F.lit(1)).alias("returned_lines")))
    per_sku = prepared_lines.groupBy("sellerSku").agg(F.count(F.lit(1)).alias("sku_lines"))
    return (per_reason.join(per_sku, "sellerSku")
            .select("sellerSku", "reason", "returned_lines",
                    (F.col("returned_lines") / F.col("sku_lines")).alias("share_of_lines")))
