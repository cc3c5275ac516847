"""Change-feed operators over the daily exports (``order_updates``).

Rows are first reduced per (order, export) by aggregations that combine within each
task before the shuffle; windows then run over one row per export of an order, never
over all rows of an order, so an order holding a large share of rows cannot stall one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from orderwright.functions.dates import parse_export_time
from orderwright.operators.rollup import clean_orders
from orderwright.schemas import EXPORT_TIME, ORDER_COLUMNS, ORDER_KEY, ORDER_KEY_LINE


def latest_order_updates(updates: DataFrame, keep_export_time: bool = False) -> DataFrame:
    """One current order row per order, rolled up from its most recent export.

    Lines missing a required field are dropped first; the export time alone decides
    which rows are latest (a late row in the latest export still wins). Each export is
    rolled up per order (partially aggregated), then the latest export's roll-up is kept
    per order, so no step holds one order's rows in a single group. With
    ``keep_export_time`` the export time follows the 36 order columns.
    """
    return latest_of_exports(export_batches(updates), keep_export_time)


def latest_of_exports(per_export: DataFrame, keep_export_time: bool = False) -> DataFrame:
    """The latest of each order's rows from :func:`export_batches`."""
    kept = ORDER_COLUMNS + ([EXPORT_TIME] if keep_export_time else [])
    latest = per_export.groupBy(ORDER_KEY).agg(
        F.max_by(F.struct(*[c for c in kept if c != ORDER_KEY]), F.col(EXPORT_TIME)).alias("__row"))
    # The grouping column stays the key, so the result keeps its partitioning by key.
    return latest.select(*[F.col(ORDER_KEY) if c == ORDER_KEY else F.col(f"__row.{c}").alias(c)
                            for c in kept])


def export_batches(updates: DataFrame) -> DataFrame:
    """Each export's rows rolled up per order: one order row per (order, export time).

    The 36 order columns are followed by ``exportedAt``, the batch time.
    """
    return clean_orders(updates, extra_keys=[EXPORT_TIME])


def late_updates(updates: DataFrame, key: str = ORDER_KEY_LINE,
                 time_col: str = EXPORT_TIME, event_col: str = "updateTime") -> DataFrame:
    """Rows that arrive after a newer state of the same order was already exported.

    ``newest_seen`` is the latest event time among the order's rows in strictly earlier
    exports. Event times are first reduced to one maximum per (order, export) - an
    aggregation combined per task - so the per-order window runs over one row per
    export, and rows find their ``newest_seen`` by an equi-join on (order, export).
    """
    rows = (updates.where(F.col(key).isNotNull())
            .withColumn("updated_at", parse_export_time(event_col)))
    per_export = rows.groupBy(key, time_col).agg(F.max("updated_at").alias("__emax"))
    earlier = (Window.partitionBy(key).orderBy(time_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    seen = per_export.withColumn("newest_seen", F.max("__emax").over(earlier)).drop("__emax")
    return (rows.where(F.col("updated_at").isNotNull())
            .join(seen, [key, time_col])
            .where(F.col("newest_seen") > F.col("updated_at"))
            .select("orderItemId", key, time_col, "updated_at", "newest_seen"))


def status_transitions(updates: DataFrame, key: str = ORDER_KEY_LINE,
                       time_col: str = EXPORT_TIME, status_col: str = "status") -> DataFrame:
    """Counts of status moves between consecutive exports of each order.

    An order's status in one export is the maximum non-null status of its rows there;
    consecutive exports with different statuses (null equal to null) make one move.
    The per-export statuses come from an aggregation combined per task before the
    shuffle, so the per-order window sees one row per export.
    """
    per_export = (updates.where(F.col(key).isNotNull())
                  .groupBy(key, time_col).agg(F.max(status_col).alias("__status")))
    order = Window.partitionBy(key).orderBy(time_col)
    moves = (per_export
             .withColumn("from_status", F.lag("__status").over(order))
             .withColumn("__pos", F.row_number().over(order))
             .where((F.col("__pos") > 1) & ~F.col("from_status").eqNullSafe(F.col("__status"))))
    return (moves.groupBy("from_status", F.col("__status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def conflicting_listings(updates: DataFrame, keys: Sequence[str] = ("orderItemId", EXPORT_TIME)
                         ) -> DataFrame:
    """Lines listed more than once in one export with different values.

    ``listings`` counts the rows, ``versions`` the distinct rows (null equal to null) and
    ``statuses`` the distinct status values with null counted as one.
    """
    whole_row = F.struct(*[F.col(c) for c in updates.columns])
    stats = updates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(whole_row).alias("versions"),
        (F.count_distinct("status") + F.max(F.col("status").isNull().cast("int")))
        .cast("long").alias("statuses"),
    )
    return stats.where(F.col("versions") > 1)


MILESTONES = ["pending", "ready_to_ship", "shipped", "delivered", "failed_delivery", "returned", "canceled"]


def order_milestones(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Per order, when it was placed and when it first reached each status, over all listings.

    One aggregation of earliest times, combined in each task. Times that do not parse are ignored, and
    statuses are compared without case; a milestone never listed is null.
    """
    columns = [ORDER_KEY_LINE, "createTime", "updateTime", "status"]
    listed = lines.select(*columns).unionByName(updates.select(*columns)).where(F.col(ORDER_KEY_LINE).isNotNull())
    status, changed = F.lower("status"), parse_export_time("updateTime")
    return listed.groupBy(ORDER_KEY_LINE).agg(
        F.min(parse_export_time("createTime")).alias("ordered_at"),
        *[F.min(F.when(status == name, changed)).alias(f"{name}_at") for name in MILESTONES])
