"""Change-feed audit jobs over the daily exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwright.operators import feed
from orderwright.session import new_job_folder, save_step, use_job_time_zone
from orderwright.sources.tables import read_order_lines, read_order_updates


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows that arrive after a newer state of the same order was exported."""
    use_job_time_zone(spark)
    return feed.late_updates(read_order_updates(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses from one export to the next."""
    return feed.status_transitions(read_order_updates(spark, data_dir))


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines listed twice in one export with different values; their rows go to quarantine."""
    updates = read_order_updates(spark, data_dir)
    conflicts = save_step(feed.conflicting_listings(updates), "conflicting-listings")
    folder = new_job_folder(spark, "feed_conflicts")
    keys = ["orderItemId", "exportedAt"]
    updates.join(conflicts.select(*keys), keys, "left_semi").write.parquet(f"{folder}/quarantine")
    return conflicts


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each order was placed and first reached each status, over the first export and the feed."""
    use_job_time_zone(spark)
    return feed.order_milestones(read_order_lines(spark, data_dir), read_order_updates(spark, data_dir))
