"""Session helpers: building a session, the job clock zone, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# All order times are wall-clock text without a zone; the jobs read them as UTC.
JOB_TIME_ZONE = "UTC"


def build_session(master: str = "local[*]", app_name: str = "orderwright",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session configured for the order jobs.

    Adaptive execution stays on so shuffle partitions coalesce and skewed joins split at
    run time. Broadcast joins are chosen only by adaptive execution, from the measured
    size of a finished shuffle stage, never from plan-time estimates (which can be far
    off after aggregations and filters). The session zone is pinned to UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        .config("spark.sql.session.timeZone", JOB_TIME_ZONE)
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_job_time_zone(spark: SparkSession) -> None:
    """Pin the session zone so timestamp text parses and formats as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != JOB_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", JOB_TIME_ZONE)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, quarantines and streaming progress below it, so every
    executor sees the same files. Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root (never reused)."""
    return f"{shared_root(spark)}/orderwright/{job}-{uuid.uuid4().hex}"


def save_step(df: DataFrame, job: str) -> DataFrame:
    """Write a step's rows below the shared root and read them back.

    Later jobs start from the saved rows, and a lost executor costs only running tasks.
    """
    path = new_job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
