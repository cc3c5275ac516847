"""Schemas and the fixed vocabulary of the order jobs.

Column names are the seller export's own (camel case) on the line side and the
warehouse names on the order side. Values that results depend on - fill defaults,
formats, sentinels and literal texts - are stated here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- order lines: the 24 columns of one seller export, in file order ---------------
ORDER_LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("orderItemId", T.LongType()),
    ("orderNumber", T.LongType()),
    ("deliveryType", T.StringType()),
    ("createTime", T.StringType()),
    ("updateTime", T.StringType()),
    ("deliveredDate", T.StringType()),
    ("customerName", T.StringType()),
    ("customerEmail", T.StringType()),
    ("shippingName", T.StringType()),
    ("shippingAddress", T.StringType()),
    ("shippingAddress3", T.StringType()),
    ("shippingAddress4", T.StringType()),
    ("shippingAddress5", T.StringType()),
    ("billingPhone", T.LongType()),
    ("payMethod", T.StringType()),
    ("unitPrice", T.LongType()),
    ("sellerDiscountTotal", T.LongType()),
    ("shippingFee", T.LongType()),
    ("status", T.StringType()),
    ("buyerFailedDeliveryReturnInitiator", T.StringType()),
    ("buyerFailedDeliveryReason", T.StringType()),
    ("sellerNote", T.StringType()),
    ("sellerSku", T.StringType()),
    ("itemName", T.StringType()),
]
ORDER_LINE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_LINE_FIELDS])
ORDER_LINE_COLUMNS = [n for n, _ in ORDER_LINE_FIELDS]

# Change feed rows: the same columns plus the time of the export that carried them.
EXPORT_TIME = "exportedAt"
ORDER_UPDATE_SCHEMA = T.StructType(
    ORDER_LINE_SCHEMA.fields + [T.StructField(EXPORT_TIME, T.TimestampType(), True)])

# Lines missing any of these are dropped before the roll-up.
REQUIRED_COLUMNS = ["deliveryType", "createTime", "orderNumber"]

# Per-line fills applied before the roll-up.
TEXT_FILL_COLUMNS = [
    "customerName", "customerEmail", "sellerNote", "buyerFailedDeliveryReason",
    "buyerFailedDeliveryReturnInitiator", "payMethod", "status",
]
TEXT_FILL_VALUE = ""
DELIVERED_SENTINEL = "01 Jan 2000 00:00"
AMOUNT_DEFAULTS = {"shippingFee": 3500, "unitPrice": 155000, "sellerDiscountTotal": -28000}

# Text tokens that exports use for a missing value.
NAN_TOKENS = ["nan", "NaN", "NaT"]
NULL_TEXT_TOKENS = ["null"]

# Timestamps in exports: two-digit day, English month abbreviation, 24-hour time.
EXPORT_TIME_FORMAT = "dd MMM yyyy HH:mm"
# Long dates such as "5 March 2021".
LONG_DATE_FORMAT = "d MMMM yyyy"

# --- order roll-up: export column -> order column -----------------------------------
ORDER_KEY_LINE = "orderNumber"
ORDER_KEY = "source_order_id"
ORDER_SUMS = {
    "unitPrice": "total_unit_price",
    "sellerDiscountTotal": "Total_discount",
    "shippingFee": "shipping_fee",
}
ORDER_MAXES = {
    "status": "status",
    "buyerFailedDeliveryReturnInitiator": "Refund_status",
    "deliveryType": "Shipping_method",
    "buyerFailedDeliveryReason": "Cancellation_reason",
    "deliveredDate": "delivered_date",
    "payMethod": "Payment_method",
    "shippingAddress": "Street",
    "shippingAddress3": "city",
    "shippingAddress4": "District",
    "shippingAddress5": "Ward",
    "customerName": "source_customer_id",
    "customerEmail": "email",
    "shippingName": "customer_name",
    "createTime": "created_at",
    "updateTime": "updated_at",
    "sellerNote": "note",
}
# billingPhone's maximum feeds two order columns.
PHONE_SOURCE = "billingPhone"
PHONE_WIDTH = 10
ORDER_TIME_COLUMNS = ["created_at", "updated_at", "delivered_date"]

# --- purchase orders: the 36 output columns in order ---------------------------------
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("purchase_order_id", T.StringType()),
    ("source_order_id", T.LongType()),
    ("state", T.StringType()),
    ("status", T.StringType()),
    ("Refund_status", T.StringType()),
    ("shipping_description", T.StringType()),
    ("shipping_code", T.StringType()),
    ("shipping_provider", T.StringType()),
    ("Shipping_method", T.StringType()),
    ("Cancellation_reason", T.StringType()),
    ("Feedback", T.StringType()),
    ("delivered_date", T.TimestampType()),
    ("total_unit_price", T.LongType()),
    ("Payment_method", T.StringType()),
    ("shipping_fee", T.LongType()),
    ("Total_payment", T.LongType()),
    ("Total_discount", T.LongType()),
    ("Street", T.StringType()),
    ("city", T.StringType()),
    ("District", T.StringType()),
    ("Ward", T.StringType()),
    ("source_customer_id", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("customer_name", T.StringType()),
    ("remote_ip", T.StringType()),
    ("customer_note", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("note", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("source_name", T.StringType()),
    ("customer_unified_key", T.LongType()),
    ("date_key", T.DateType()),
]
ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])
ORDER_COLUMNS = [n for n, _ in ORDER_FIELDS]

# The 11 columns the order table reserves but the export does not fill.
PLACEHOLDER_TYPES: dict[str, T.DataType] = {
    "state": T.StringType(),
    "shipping_description": T.StringType(),
    "shipping_code": T.StringType(),
    "shipping_provider": T.StringType(),
    "Feedback": T.StringType(),
    "remote_ip": T.StringType(),
    "customer_note": T.StringType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "day": T.IntegerType(),
    "source_name": T.StringType(),
}

# --- slowly changing dimensions ------------------------------------------------------
IS_CURRENT = "is_current"
EFFECTIVE_TS = "effective_ts"
EXPIRY_TS = "expiry_ts"
SCD2_INITIAL_EFFECTIVE = "2022-01-01 00:00:00.000"
SCD2_OPEN_EXPIRY = "9999-12-31 23:59:59.999"
SCD2_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [
    T.StructField(IS_CURRENT, T.IntegerType(), True),
    T.StructField(EFFECTIVE_TS, T.TimestampType(), True),
    T.StructField(EXPIRY_TS, T.TimestampType(), True),
])
SCD2_COLUMNS = [f.name for f in SCD2_SCHEMA.fields]

# --- versioned tables ----------------------------------------------------------------
HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("num_rows", T.LongType(), False),
])

# --- literal texts used by the table changes -----------------------------------------
DELIVERED_STATUS = "delivered"
CANCELED_STATUS = "canceled"
DELIVERED_NOTE = "Giao hàng thành công"
NO_REFUND = "No refund"
REFUND_LOADING = "Loading..."
