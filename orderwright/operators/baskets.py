"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderwright.schemas import ORDER_KEY_LINE
from orderwright.session import save_step


def bought_together(lines: DataFrame, order: str = ORDER_KEY_LINE, product: str = "sellerSku") -> DataFrame:
    """For every two products that share an order: how many orders hold both, how many hold each, and the lift.

    An order holds a product once, however many lines list it. ``sku_a`` is the smaller by code point. Lift
    is the number of shared orders over what chance gives if products fell into orders independently.
    Lines without an order or a product take no part.
    """
    # Orders become sorted lists of different products once; counts and pairs both start from them.
    held = lines.where(F.col(order).isNotNull() & F.col(product).isNotNull()).select(order, product).distinct()
    baskets = save_step(held.groupBy(order).agg(F.sort_array(F.collect_list(product)).alias("held")), "baskets")
    orders = baskets.count()
    # Two explodes in a row pass pairs on one by one; no row ever holds all pairs of a large order.
    pairs = (baskets.where(F.size("held") > 1)
             .select("held", F.posexplode("held").alias("at", "sku_a"))
             .select("sku_a", F.explode(F.expr("slice(held, at + 2, size(held))")).alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together")))
    each = baskets.select(F.explode("held").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.join(each.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
            .join(each.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
            .select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
