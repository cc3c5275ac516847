"""Tables that may leave the order team: buyers can be told apart, but not identified."""

from __future__ import annotations

import os
import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderwright.functions.pseudonyms import Pseudonyms
from orderwright.session import new_job_folder, shared_root
from orderwright.sources.tables import read_order_lines

KEY_VARIABLE = "PSEUDONYM_KEY"
SHARED_COLUMNS = ["orderItemId", "orderNumber", "deliveryType", "createTime", "updateTime", "deliveredDate",
                  "shippingAddress3", "payMethod", "unitPrice", "sellerDiscountTotal", "shippingFee", "status",
                  "buyerFailedDeliveryReturnInitiator", "buyerFailedDeliveryReason", "sellerSku", "itemName"]


def secret_key(spark: SparkSession) -> bytes:
    """The key in the environment variable PSEUDONYM_KEY, else one kept below the shared folder.

    The kept key is drawn at random when it is first needed. Whoever can read it can test guesses of phones and
    e-mails, so give the folder ``orderwright/pseudonym-key`` to this job alone.
    """
    if os.environ.get(KEY_VARIABLE):
        return os.environ[KEY_VARIABLE].encode()
    path = f"{shared_root(spark)}/orderwright/pseudonym-key"
    try:
        kept = spark.read.schema("key string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        drawn = spark.createDataFrame([(secrets.token_hex(32),)], "key string")
        drawn.coalesce(1).write.mode("append").parquet(path)
        kept = spark.read.schema("key string").parquet(path)
    return kept.agg(F.min("key")).first()[0].encode()  # one key, even if two jobs drew one at once


def pseudonymize(lines: DataFrame, key: bytes) -> DataFrame:
    """Order lines with tokens in place of phone and e-mail, and without names, notes and addresses below the
    province. E-mails count as equal after trimming and lower-casing; '' and 'nan' are missing."""
    names = Pseudonyms(lines.sparkSession, key)
    email = F.lower(F.trim("customerEmail"))
    return lines.select(*SHARED_COLUMNS, names.token(F.col("billingPhone"), "phone").alias("phone_token"),
                        names.token(F.when(~email.isin("", "nan"), email), "email").alias("email_token"))


def pseudonymized_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shareable order lines and return them as written."""
    shared = pseudonymize(read_order_lines(spark, data_dir), secret_key(spark))
    path = f"{new_job_folder(spark, 'shared-order-lines')}/order_lines"
    shared.write.parquet(path)
    return spark.read.schema(shared.schema).parquet(path)
