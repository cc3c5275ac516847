"""Predictive jobs: cancellation risk, repeat purchases and daily order volume."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from orderwright.functions.text import fold_name
from orderwright.operators.logistic import add_category_odds, fit_logistic, logistic
from orderwright.schemas import CANCELED_STATUS, ORDER_KEY
from orderwright.session import save_step

CATEGORICAL = ["Payment_method", "Shipping_method", "city"]
NUMERIC = ["total_unit_price", "shipping_fee", "Total_discount", "line_count"]


def _log_amount(amount: Column) -> Column:
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def cancellation_features(orders: DataFrame) -> DataFrame:
    """Orders (with their ``line_count``) as the model's inputs: categories, log amounts and the label."""
    return orders.select(
        ORDER_KEY, "created_at", *CATEGORICAL,
        _log_amount(F.coalesce("total_unit_price", F.lit(0))).alias("total_unit_price"),
        _log_amount(F.coalesce("shipping_fee", F.lit(0))).alias("shipping_fee"),
        _log_amount(-F.coalesce("Total_discount", F.lit(0))).alias("Total_discount"),
        _log_amount(F.coalesce("line_count", F.lit(1))).alias("line_count"),
        F.coalesce((F.col("status") == F.lit(CANCELED_STATUS)).cast("double"), F.lit(0.0)).alias("label"),
    )


def cancellation_model(features: DataFrame, train_before: str = "2023-01-01",
                       score_year: int = 2023) -> DataFrame:
    """Learn from orders created before ``train_before`` and score every order created in
    ``score_year``: ``source_order_id, p_cancel``.

    ``features`` comes from :func:`cancellation_features`; training reads it several times, so
    callers hand in a saved table.
    """
    known = features.where(F.col("created_at") < F.lit(train_before).cast("timestamp"))
    scored = features.where(F.year("created_at") == F.lit(score_year))
    train = save_step(add_category_odds(known, known, CATEGORICAL, "label"), "cancellation-training")
    inputs = CATEGORICAL + NUMERIC
    coefficients = fit_logistic(train, inputs, "label")
    return (add_category_odds(scored, known, CATEGORICAL, "label")
            .select(ORDER_KEY, logistic(coefficients, inputs).alias("p_cancel")))


REPURCHASE_INPUTS = ["orders", "recent_orders", "months", "spend", "days_since_last", "days_known"]


def customer_history(customer_days: DataFrame, until: date, recent_days: int = 182) -> DataFrame:
    """What is known of each customer before ``until``, from one row per customer and order day."""
    end = F.lit(until)
    recent = F.datediff(end, "order_date") <= recent_days
    return (customer_days.where(F.col("order_date") < end).groupBy("customer_unified_key").agg(
        F.log1p(F.sum("orders").cast("double")).alias("orders"),
        F.log1p(F.sum(F.when(recent, F.col("orders")).otherwise(0)).cast("double")).alias("recent_orders"),
        F.log1p(F.count_distinct(F.trunc("order_date", "month")).cast("double")).alias("months"),
        _log_amount(F.sum("spend")).alias("spend"),
        F.log1p(F.datediff(end, F.max("order_date")).cast("double")).alias("days_since_last"),
        F.log1p(F.datediff(end, F.min("order_date")).cast("double")).alias("days_known")))


def repurchase_model(orders: DataFrame, score_at: date, train_at: date) -> DataFrame:
    """The chance that a customer orders again in the half year after ``score_at``.

    The model learns from customers as they stood at ``train_at`` and whether they ordered from then up to
    ``score_at``; it then scores every customer known before ``score_at``. No later order is read.
    Customers without a key, and orders without a creation time, take no part.
    """
    # One row per customer and day, so a reseller with a tenth of all orders is a few hundred rows.
    days = save_step(
        orders.where(F.col("customer_unified_key").isNotNull() & (F.col("created_at") < F.lit(score_at)))
        .groupBy("customer_unified_key", F.to_date("created_at").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("Total_payment"), F.lit(0)).alias("spend")),
        "customer-days")
    again = days.where(F.col("order_date") >= F.lit(train_at)).select("customer_unified_key").distinct()
    train = save_step(
        customer_history(days, train_at).join(again.withColumn("again", F.lit(1.0)), "customer_unified_key", "left")
        .withColumn("again", F.coalesce("again", F.lit(0.0))), "repurchase-training")
    coefficients = fit_logistic(train, REPURCHASE_INPUTS, "again")
    return customer_history(days, score_at).select(
        "customer_unified_key", logistic(coefficients, REPURCHASE_INPUTS).alias("p_repurchase"))


# Sale days of the marketplace calendar: month number equal to day (9/9, 10/10, 11/11, 12/12).
SALE_DAY_MONTHS = (9, 10, 11, 12)

FORECAST_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("forecast_orders", T.DoubleType()),
    T.StructField("is_sale_day", T.BooleanType()),
])


def _design(days: pd.DatetimeIndex, origin: pd.Timestamp) -> np.ndarray:
    t = ((days - origin).days.to_numpy() / 365.25).astype(float)
    dow = np.stack([(days.dayofweek == k).astype(float) for k in range(1, 7)], axis=1)
    sale = ((days.month == days.day) & days.month.isin(SALE_DAY_MONTHS)).astype(float)
    month = np.stack([(days.month == k).astype(float) for k in range(2, 13)], axis=1)
    return np.column_stack([np.ones(len(days)), t, dow, np.asarray(sale), month])


def forecast_province(history: pd.DataFrame, horizon_days: int, end: date) -> pd.DataFrame:
    """Fit log(1 + daily orders) on trend, weekday, month and sale-day effects for one province
    and forecast the ``horizon_days`` after ``end``."""
    city = history["city"].iloc[0]
    counts = history.set_index(pd.to_datetime(history["order_date"]))["orders"].astype(float)
    days = pd.date_range(counts.index.min(), pd.Timestamp(end), freq="D")
    y = np.log1p(counts.reindex(days, fill_value=0.0).to_numpy())
    origin = days[0]
    x = _design(days, origin)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    future = pd.date_range(pd.Timestamp(end) + pd.Timedelta(days=1), periods=horizon_days, freq="D")
    pred = np.expm1(_design(future, origin) @ coef).clip(min=0.0)
    sale = (future.month == future.day) & future.month.isin(SALE_DAY_MONTHS)
    return pd.DataFrame({"city": city, "order_date": future.date, "forecast_orders": pred,
                         "is_sale_day": np.asarray(sale)})


def order_volume_forecast(orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily order forecasts per province for ``horizon_days`` after the data ends.

    Spark counts orders per province and day (a partially aggregated shuffle), so each
    province's model sees one row per day, not per order; the per-province fits run in
    parallel as grouped pandas functions. Provinces are named by their folded spelling.
    """
    daily = save_step(daily_province_orders(orders), "daily-province-orders")
    end = daily.agg(F.max("order_date")).first()[0]
    if end is None:
        return orders.sparkSession.createDataFrame([], FORECAST_SCHEMA)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return forecast_province(pdf, horizon_days, end)

    return daily.groupBy("city").applyInPandas(fit, FORECAST_SCHEMA)


BACKTEST_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("actual_orders", T.DoubleType()),
    T.StructField("forecast_orders", T.DoubleType()),
    T.StructField("mean_abs_error", T.DoubleType()),
])


def daily_province_orders(orders: DataFrame) -> DataFrame:
    """Orders per folded province and creation day (a partially aggregated shuffle); orders
    without a province are a group of their own."""
    by_spelling = (orders.where(F.col("created_at").isNotNull())
                   .groupBy("city", F.to_date("created_at").alias("order_date"))
                   .agg(F.count(F.lit(1)).alias("orders")))
    return (by_spelling.withColumn("city", fold_name("city"))
            .groupBy("city", "order_date").agg(F.sum("orders").alias("orders")))


def forecast_backtest(orders: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Fit each province's model without the last ``holdout_days`` of data and compare its
    forecast with the orders actually placed then: per province, the held-out days, the
    actual and forecast totals and the mean absolute daily error."""
    daily = save_step(daily_province_orders(orders), "daily-province-orders")
    end = daily.agg(F.max("order_date")).first()[0]
    if end is None:
        return orders.sparkSession.createDataFrame([], BACKTEST_SCHEMA)
    cut = end - pd.Timedelta(days=holdout_days).to_pytimedelta()

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        dates = pd.to_datetime(pdf["order_date"])
        train = pdf[dates <= pd.Timestamp(cut)]
        if train.empty:
            return pd.DataFrame(columns=[f.name for f in BACKTEST_SCHEMA.fields])
        fc = forecast_province(train, holdout_days, cut)
        actual = (pdf.assign(order_date=dates.dt.date).set_index("order_date")["orders"]
                  .reindex(fc["order_date"], fill_value=0).astype(float).to_numpy())
        err = np.abs(actual - fc["forecast_orders"].to_numpy())
        return pd.DataFrame({"city": [pdf["city"].iloc[0]], "days": [holdout_days],
                             "actual_orders": [actual.sum()],
                             "forecast_orders": [float(fc["forecast_orders"].sum())],
                             "mean_abs_error": [float(err.mean())]})

    return daily.groupBy("city").applyInPandas(score, BACKTEST_SCHEMA)
