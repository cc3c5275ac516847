"""The nightly run that brings the whole order warehouse up to date, and the monthly closing of its books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderwright.functions.dates import format_month, parse_export_time
from orderwright.operators import feed, reports, scd
from orderwright.operators.cleaning import missing_required
from orderwright.operators.merge import upsert
from orderwright.operators.rollup import clean_orders
from orderwright.plans.dimensions import TRACKED_COLUMNS
from orderwright.plans.ingest import ingest_lines
from orderwright.schemas import AMOUNT_DEFAULTS, EXPORT_TIME, ORDER_KEY, ORDER_LINE_COLUMNS
from orderwright.session import new_job_folder, use_job_time_zone
from orderwright.sources import export_files
from orderwright.sources import snapshots as snap
from orderwright.sources.csv import write_delimited
from orderwright.sources.runs import Run
from orderwright.sources.tables import read_export_lines, read_order_lines, read_order_updates

REPORTS = [reports.cancellations_by_reason, reports.top_customers, reports.revenue_by_city, reports.orders_by_year,
           reports.orders_by_hour, reports.top_payment_methods, reports.payment_vs_discount,
           reports.refunds_by_initiator, reports.deliveries_month_by_year]


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str, name: str) -> DataFrame:
    """One run of the warehouse at ``root``; returns the new version of its order table.

    Lines of the first export and of the seller files are cleaned and rolled up together; the change feed then
    overwrites the orders it lists. Outputs of the run, which become visible together:

    * ``files``: typed lines, quarantined records and a report of the seller files
    * ``rejected_lines``: lines without a required field
    * ``orders``: the order table, as a new version of the versioned table ``root/orders``
    * ``orders_csv``: the same, pipe-separated with a header
    * ``order_dimension``: every order's history (type 2)
    * one table for each of the nine reports, all from the saved order table

    A run that stopped goes on where it was when called again with the same name.
    """
    use_job_time_zone(spark)
    run = Run(spark, root, name)
    files = run.save("files", lambda path: ingest_lines(spark, read_export_lines(spark, data_dir), path))
    lines = read_order_lines(spark, data_dir).unionByName(
        spark.read.parquet(f"{files}/order_lines").select(*ORDER_LINE_COLUMNS))
    run.table("rejected_lines", lambda: missing_required(lines))
    first = run.table("first_orders", lambda: clean_orders(lines))
    exports = run.table("export_orders", lambda: feed.export_batches(read_order_updates(spark, data_dir)))

    def new_orders() -> DataFrame:
        latest = run.table("latest_orders", lambda: feed.latest_of_exports(exports))
        return upsert(first, latest, ORDER_KEY, null_keys=False)

    table = f"{run.root}/orders"
    version = int(run.step("orders", lambda: str(snap.stage_version(new_orders(), table))))
    orders = snap.staged_version(spark, table, version)
    run.save("orders_csv", lambda path: write_delimited(orders, path, sep="|"))
    run.table("order_dimension", lambda: scd.scd2_apply(
        scd.scd2_init(first), exports, ORDER_KEY, EXPORT_TIME, compare=TRACKED_COLUMNS))
    for report in REPORTS:
        run.table(report.__name__, lambda: report(orders))
    snap.commit_version_once(spark, table, version, "REFRESH")
    run.publish()
    return orders


def refresh_order_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first run of a new warehouse: build every table and report, and return the order table."""
    return refresh_warehouse(spark, data_dir, new_job_folder(spark, "order-warehouse"), "first")


def sales_ledger(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Money per order month and latest line status, each order line counted once.

    ``lines`` may list a line several times; ``updates`` lists it again with an export time. The latest
    export decides the status, the highest status winning where it lists several; lines that no
    export lists take theirs from ``lines``. Amounts are the highest ever listed, or the usual defaults, and
    the month is that of the earliest creation time.
    """
    columns = ["orderItemId", "status", "createTime", *AMOUNT_DEFAULTS]
    listings = lines.select(*columns, F.lit(None).cast("timestamp").alias(EXPORT_TIME)).unionByName(
        updates.select(*columns, F.col(EXPORT_TIME).cast("timestamp").alias(EXPORT_TIME)))
    per_line = listings.where(F.col("orderItemId").isNotNull()).groupBy("orderItemId").agg(
        # Structs compare field by field with nulls lowest: export time first, then status.
        F.max(F.struct(EXPORT_TIME, F.lower("status").alias("status")))["status"].alias("status"),
        F.min(parse_export_time("createTime")).alias("created_at"),
        *[F.coalesce(F.max(c), F.lit(default)).alias(c) for c, default in AMOUNT_DEFAULTS.items()])
    return per_line.groupBy(format_month("created_at").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("unitPrice").alias("sales"),
        F.sum("sellerDiscountTotal").alias("discount"), F.sum("shippingFee").alias("shipping"))


def monthly_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger over the first export, the seller files and the change feed."""
    use_job_time_zone(spark)
    records = export_files.parse_export_lines(read_export_lines(spark, data_dir))
    lines = read_order_lines(spark, data_dir).unionByName(
        export_files.typed_lines(records).select(*ORDER_LINE_COLUMNS))
    return sales_ledger(lines, read_order_updates(spark, data_dir))
