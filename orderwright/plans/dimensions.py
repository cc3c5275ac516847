"""Dimension jobs: type 2 and type 3 order dimensions fed by the daily exports.

The order dimension starts from the cleaned order table. Every export of the change
feed is one batch, rolled up to one order row per order; all batches are applied in
one set-based pass ordered by export time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderwright.operators import feed, scd
from orderwright.plans.cleaning import order_table
from orderwright.schemas import EXPORT_TIME, ORDER_COLUMNS, ORDER_KEY
from orderwright.session import new_job_folder, save_step, use_job_time_zone
from orderwright.sources import snapshots as snap
from orderwright.sources.snapshots import as_utc
from orderwright.sources.tables import read_order_updates

# A new version opens when any order column but the surrogate id changes.
TRACKED_COLUMNS = [c for c in ORDER_COLUMNS if c not in ("purchase_order_id", ORDER_KEY)]
INITIAL_LOAD_AT = "2022-01-01 00:00"
AS_OF = "2023-01-01 00:00:00"
AS_OF_EXPORT = "2023-09-14 00:00:00"


def export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export's rows rolled up per order, stamped with the export time.

    Saved once: applying them to a dimension reads them several times.
    """
    use_job_time_zone(spark)
    return save_step(feed.export_batches(read_order_updates(spark, data_dir)), "export-orders")


def initial_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.scd2_init(order_table(spark, data_dir))


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order current from 2022-01-01, saved as version 0 of the dimension table."""
    root = f"{new_job_folder(spark, 'scd2_initial_load')}/order_dim"
    snap.snapshot_write(initial_dimension(spark, data_dir), root, "WRITE", ts=INITIAL_LOAD_AT,
                        create=True)
    return snap.snapshot_latest(spark, root)


def applied_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 dimension after every export batch (lazy)."""
    return scd.scd2_apply(initial_dimension(spark, data_dir), export_batches(spark, data_dir),
                          ORDER_KEY, EXPORT_TIME, compare=TRACKED_COLUMNS)


def _saved_dimension(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    """Save the initial load (version 0) and the applied dimension (version 1)."""
    root = f"{new_job_folder(spark, job)}/order_dim"
    snap.snapshot_write(initial_dimension(spark, data_dir), root, "WRITE", ts=INITIAL_LOAD_AT,
                        create=True)
    batches = export_batches(spark, data_dir)
    applied = scd.scd2_apply(snap.snapshot_as_of_version(spark, root, 0), batches, ORDER_KEY,
                             EXPORT_TIME, compare=TRACKED_COLUMNS)
    snap.snapshot_write(applied, root, "MERGE")
    return root, snap.snapshot_latest(spark, root)


def scd2_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every export to the type 2 dimension, closing and opening versions."""
    return _saved_dimension(spark, data_dir, "scd2_apply_updates")[1]


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current rows of the dimension as the current table."""
    root, dim = _saved_dimension(spark, data_dir, "scd2_current")
    scd.scd2_current(dim).write.parquet(f"{root}_current")
    return spark.read.parquet(f"{root}_current")


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of every order as the history table."""
    root, dim = _saved_dimension(spark, data_dir, "scd2_history")
    scd.scd2_history(dim).write.parquet(f"{root}_history")
    return spark.read.parquet(f"{root}_history")


def scd2_as_of(spark: SparkSession, data_dir: str, ts: str = AS_OF) -> DataFrame:
    """Each order as it stood at ``ts``."""
    return scd.scd2_as_of(applied_dimension(spark, data_dir), ts)


def scd2_as_of_export(spark: SparkSession, data_dir: str, ts: str = AS_OF_EXPORT) -> DataFrame:
    """The saved dimension, history included, as it stood after the last export up to ``ts``."""
    return scd.scd2_as_of_change(_saved_dimension(spark, data_dir, "scd2_as_of_export")[1], ts)


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the applied dimension with integrity problems (empty when correct)."""
    return scd.scd2_problems(applied_dimension(spark, data_dir), ORDER_KEY)


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in each status at the end of every day, from 2022 to the day of the latest export."""
    use_job_time_zone(spark)
    last = read_order_updates(spark, data_dir).agg(F.to_date(F.max(EXPORT_TIME))).first()[0]
    first = as_utc(INITIAL_LOAD_AT).date()
    return scd.scd2_counts_by_day(applied_dimension(spark, data_dir), "status", first, last or first).select(
        "day", "status", F.col("n").alias("orders"))


def scd3_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3: current values plus the previous status, over every export batch."""
    dim = scd.scd3_init(order_table(spark, data_dir), ["status"])
    return scd.scd3_apply(dim, export_batches(spark, data_dir), ORDER_KEY, EXPORT_TIME,
                          ["status"])


def apply_export(spark: SparkSession, root: str, export_rows: DataFrame,
                 ts: str | None = None) -> int:
    """Daily job: apply one export's rows (order-update rows) to the latest version of the
    type 2 dimension at ``root`` and save the result as its next version.

    Re-running it for an export already applied changes no row; an export older than
    the versions it would close fails the job before anything is saved.
    """
    use_job_time_zone(spark)
    current = snap.snapshot_latest(spark, root)
    batch = save_step(feed.export_batches(export_rows), "export-orders")
    applied = scd.scd2_apply(current, batch, ORDER_KEY, EXPORT_TIME, compare=TRACKED_COLUMNS)
    return snap.snapshot_write(applied, root, "MERGE", ts=ts)
