"""Analytics jobs: customer identity, cohorts, sketches, risk and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderwright.operators import analytics as an
from orderwright.operators import models
from orderwright.operators.baskets import bought_together
from orderwright.operators.cleaning import prepare_lines, require_columns
from orderwright.operators.rollup import finish_orders, rollup_orders
from orderwright.plans.cleaning import order_table
from orderwright.schemas import ORDER_SUMS
from orderwright.session import save_step, use_job_time_zone
from orderwright.sources.tables import read_order_lines


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders linked into customer clusters through shared phones or e-mails."""
    return an.identity_clusters(order_table(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers ordering in each month."""
    return an.approx_distinct_customers_by_month(order_table(spark, data_dir))


def approx_payment_quartiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of order payment per province."""
    return an.approx_payment_quartiles_by_city(order_table(spark, data_dir))


def heavy_hitter_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 seller stock codes by number of order lines."""
    return an.heavy_hitter_skus(read_order_lines(spark, data_dir), 20)


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-order cohorts and how many order again in each later month."""
    return an.repeat_purchase_cohorts(order_table(spark, data_dir))


def revenue_by_province_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and payment per province after folding spelling variants."""
    return an.revenue_by_province_normalized(order_table(spark, data_dir))


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of every order created in 2023, learned from earlier orders.

    The roll-up counts each order's lines along the way; its result is saved, as training reads it
    several times.
    """
    use_job_time_zone(spark)
    lines = prepare_lines(read_order_lines(spark, data_dir)).withColumn("line", F.lit(1))
    orders = finish_orders(rollup_orders(lines, sums=ORDER_SUMS | {"line": "line_count"}), keep=["line_count"])
    return models.cancellation_model(save_step(models.cancellation_features(orders), "cancellation-features"))


def repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each customer known by mid-2023 orders again in the second half of 2023."""
    return models.repurchase_model(order_table(spark, data_dir), date(2023, 7, 1), date(2023, 1, 1))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stock codes that share orders, with their lift over chance."""
    return bought_together(require_columns(read_order_lines(spark, data_dir)))


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order forecasts per province for the four weeks after the data ends."""
    return models.order_volume_forecast(order_table(spark, data_dir), 28)


def identity_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer cluster: orders, spend, phones, e-mails, provinces, first and last order."""
    orders = order_table(spark, data_dir)
    return an.identity_cluster_summary(orders, an.identity_clusters(orders))


def sku_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per stock code and order date."""
    return an.sku_daily_sales(prepare_lines(read_order_lines(spark, data_dir)))


def order_volume_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per province over the last four weeks, held out from the fit."""
    return models.forecast_backtest(order_table(spark, data_dir), 28)


def sku_returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned or failed-delivery lines per stock code and reason, with their share."""
    return an.sku_returns_by_reason(prepare_lines(read_order_lines(spark, data_dir)))
