"""Cleaning jobs: raw order lines -> validated lines -> the purchase order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderwright.functions.dates import parse_long_date
from orderwright.operators import cleaning as ops
from orderwright.operators.profile import profile
from orderwright.operators.reports import null_report, value_counts
from orderwright.operators.rollup import clean_orders as build_orders
from orderwright.schemas import NAN_TOKENS, NULL_TEXT_TOKENS, ORDER_SCHEMA
from orderwright.session import new_job_folder, use_job_time_zone
from orderwright.sources.csv import write_delimited, read_delimited
from orderwright.sources.tables import read_order_lines

# Text tokens that a validation report counts as a missing value.
REPORT_TOKENS = NAN_TOKENS + NULL_TEXT_TOKENS


def order_table(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The purchase order table computed from the order-line export (lazy, one shuffle)."""
    use_job_time_zone(spark)
    return build_orders(read_order_lines(spark, data_dir), **options)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean one export into the order table, save it, export it, and return the saved table.

    Writes ``orders`` (Parquet) and ``orders_csv`` (pipe-separated, header) into a fresh
    job folder under the shared root.
    """
    folder = new_job_folder(spark, "clean_orders")
    orders = order_table(spark, data_dir)
    orders.write.parquet(f"{folder}/orders")
    saved = spark.read.schema(ORDER_SCHEMA).parquet(f"{folder}/orders")
    write_delimited(saved, f"{folder}/orders_csv", sep="|")
    return saved


def clean_orders_parse_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order table whose times are parsed per line before the maximum."""
    return order_table(spark, data_dir, parse_first=True)


def clean_orders_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order table where 'nan', 'NaN' and 'NaT' count as missing before filter and fills."""
    return order_table(spark, data_dir, null_tokens=NAN_TOKENS)


def clean_orders_net_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order table whose ``Total_payment`` subtracts the seller discount."""
    return order_table(spark, data_dir, net=True)


def orders_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table as pipe-separated CSV with a header and read it back."""
    folder = new_job_folder(spark, "orders_csv_export")
    write_delimited(order_table(spark, data_dir), f"{folder}/orders_csv", sep="|")
    return read_delimited(spark, f"{folder}/orders_csv", ORDER_SCHEMA, sep="|")


def prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines after the required-field filter and the per-line fills."""
    return ops.prepare_lines(read_order_lines(spark, data_dir))


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after the required-field filter, and orders after the roll-up.

    One pass: the distinct order count is an aggregate over the kept lines.
    """
    lines = read_order_lines(spark, data_dir)
    kept = ops.required_present()
    return (lines.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(kept).alias("kept_lines"),
        F.count_distinct(F.when(kept, F.col("orderNumber"))).alias("orders"))
        .select("raw_lines", "kept_lines",
                (F.col("raw_lines") - F.col("kept_lines")).alias("dropped_lines"), "orders"))


def required_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped for a null required field, with the reason, saved as a quarantine."""
    folder = new_job_folder(spark, "required_field_rejects")
    rejects = ops.missing_required(read_order_lines(spark, data_dir))
    rejects.write.parquet(f"{folder}/quarantine")
    return spark.read.schema(rejects.schema).parquet(f"{folder}/quarantine")


def nullify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with 'nan', 'NaN' and 'NaT' turned into nulls in every text column."""
    return ops.nullify_tokens(read_order_lines(spark, data_dir), NAN_TOKENS)


def nullify_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the literal text 'null' turned into nulls in every text column."""
    return ops.nullify_null_text(read_order_lines(spark, data_dir))


def fill_matching_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill of integer 0 restricted to the text column ``status``: no row changes."""
    return ops.fill_matching_type(read_order_lines(spark, data_dir), 0, ["status"])


def parse_long_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation times written as a long date (``5 March 2021``) parsed to midnight UTC."""
    use_job_time_zone(spark)
    lines = read_order_lines(spark, data_dir)
    parsed = lines.select("orderItemId", "createTime",
                          parse_long_date("createTime").alias("created_date"))
    return parsed.where(F.col("created_date").isNotNull())


def line_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column: nulls, missing-value tokens and blank texts."""
    return null_report(read_order_lines(spark, data_dir), REPORT_TOKENS)


def delivery_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per delivery type, tokens and null as their own groups."""
    return value_counts(read_order_lines(spark, data_dir), "deliveryType", "num")


def pay_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared lines per payment method ('' and 'nan' separate)."""
    return value_counts(prepared_lines(spark, data_dir), "payMethod", "count")


def line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric line columns after the required-field filter."""
    lines = ops.require_columns(read_order_lines(spark, data_dir))
    return profile(lines, ["orderNumber", "billingPhone", "unitPrice",
                           "sellerDiscountTotal", "shippingFee"])


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric columns of the order table."""
    return profile(order_table(spark, data_dir),
                   ["source_order_id", "total_unit_price", "shipping_fee", "Total_payment",
                    "Total_discount", "customer_unified_key"])


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the order-line export (all 24 columns, null equal to null)."""
    return read_order_lines(spark, data_dir).distinct()
