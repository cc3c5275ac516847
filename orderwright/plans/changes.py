"""Merge jobs: bring the order table up to date with the daily exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderwright.operators import feed
from orderwright.operators.merge import merge_assign, merge_sync, upsert
from orderwright.operators.ordering import random_rows
from orderwright.plans.cleaning import order_table
from orderwright.plans.versions import CREATED_AT
from orderwright.schemas import NO_REFUND, ORDER_KEY, REFUND_LOADING
from orderwright.session import new_job_folder, save_step, use_job_time_zone
from orderwright.sources import snapshots as snap
from orderwright.sources.tables import read_order_updates

MERGED_AT = "2023-09-16 08:00"

# Whether order tables can hold a null order key: never, cleaning drops such lines.
ORDER_NULL_KEYS = False


def latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current order row per order from its most recent export (the merge source)."""
    use_job_time_zone(spark)
    return feed.latest_order_updates(read_order_updates(spark, data_dir))


def latest_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed rolled up to one order row per order, from its latest export."""
    return latest_updates(spark, data_dir)


def _merge_and_save(spark: SparkSession, data_dir: str, job: str, merged_of) -> DataFrame:
    """Save the order table as version 0, the merge with the latest updates as version 1 ('MERGE')."""
    root = f"{new_job_folder(spark, job)}/orders"
    snap.snapshot_write(order_table(spark, data_dir), root, "WRITE", ts=CREATED_AT, create=True)
    target = snap.snapshot_as_of_version(spark, root, 0)
    source = save_step(latest_updates(spark, data_dir), "latest-updates")
    snap.snapshot_write(merged_of(target, source), root, "MERGE", ts=MERGED_AT)
    return snap.snapshot_latest(spark, root)


def merge_sync_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update matched orders, insert new ones, delete orders the latest updates lack."""
    return _merge_and_save(spark, data_dir, "merge_sync_updates",
                           lambda target, source: merge_sync(target, source, ORDER_KEY,
                                                             null_keys=ORDER_NULL_KEYS))


def scd1_upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1: overwrite changed orders with their latest values, insert new ones, keep others."""
    return _merge_and_save(spark, data_dir, "scd1_upsert_updates",
                           lambda target, source: upsert(target, source, ORDER_KEY,
                                                         null_keys=ORDER_NULL_KEYS))


def merge_assign_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched orders become 'No refund'; each new order adds a 'Loading...' placeholder row."""
    source = save_step(latest_updates(spark, data_dir).select(ORDER_KEY), "updated-orders")
    return merge_assign(order_table(spark, data_dir), source, ORDER_KEY,
                        update={"Refund_status": NO_REFUND},
                        insert={"Refund_status": REFUND_LOADING},
                        null_keys=ORDER_NULL_KEYS)


def merge_sync_full_source(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Synchronise a two-order sample with the whole order table as source."""
    orders = save_step(order_table(spark, data_dir), "orders")
    # Two rows go to every task, so the whole table is neither moved nor sorted to find matches.
    sample = F.broadcast(random_rows(orders, 2, seed=seed, key=ORDER_KEY))
    return merge_sync(sample, orders, ORDER_KEY, null_keys=ORDER_NULL_KEYS)
