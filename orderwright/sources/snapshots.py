"""Versioned tables as Parquet snapshots addressed by path.

Layout under ``root``::

    root/v=<N>/       the table as of version N (Parquet)
    root/_history/    one small Parquet file per committed version:
                      (version, timestamp, operation, num_rows)

A version becomes visible only when its history entry exists. Writing a version
writes its data first and the history entry last, so a reader never sees a partial
version, and re-running an interrupted write simply replaces the unlisted ``v=N``.
Each version is a full copy; one writer at a time is assumed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderwright.schemas import HISTORY_SCHEMA


class TableExistsError(RuntimeError):
    """Creating a versioned table where one already exists."""


class VersionNotFoundError(LookupError):
    """Reading a version or time the table does not have."""


def as_utc(ts: str | datetime | None) -> datetime:
    """A zone-aware UTC datetime from text (``2023-09-14``, ``2023-09-14 08:00``) or a datetime.

    Text without a zone is read as UTC; ``None`` is the current time.
    """
    if ts is None:
        return datetime.now(timezone.utc)
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.strip())
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def _data_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def _history_path(root: str) -> str:
    return f"{root.rstrip('/')}/_history"


def _read_history(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        hist = spark.read.schema(HISTORY_SCHEMA).parquet(_history_path(root))
        # Listing happens lazily in some cases; force the path check now.
        hist.inputFiles()
        return hist
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _versions(spark: SparkSession, root: str, at: datetime | None = None) -> list[int]:
    """Committed version numbers (saved at or before ``at`` when given), ascending.

    The history holds one row per version, so this collects metadata, never table data.
    """
    hist = _read_history(spark, root)
    if hist is None:
        return []
    if at is not None:
        hist = hist.where(F.col("timestamp") <= F.lit(at))
    return sorted({r["version"] for r in hist.select("version").collect()})


def stage_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version's data without committing it; returns its number.

    Staged data stays invisible to readers until :func:`commit_version`; staging again
    (e.g. a re-run after a failure) replaces it.
    """
    versions = _versions(df.sparkSession, root)
    version = versions[-1] + 1 if versions else 0
    df.write.mode("overwrite").parquet(_data_path(root, version))
    return version


def commit_version(spark: SparkSession, root: str, version: int, operation: str,
                   ts: str | datetime | None = None) -> None:
    """Publish a staged version by appending its history entry (row count from the footers)."""
    num_rows = spark.read.parquet(_data_path(root, version)).count()
    entry = spark.createDataFrame([(version, as_utc(ts), operation, num_rows)], HISTORY_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_history_path(root))


def staged_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """A version as staged, committed or not, for the job that staged it."""
    return spark.read.parquet(_data_path(root, version))


def commit_version_once(spark: SparkSession, root: str, version: int, operation: str) -> None:
    """Commit a staged version unless an earlier attempt of the same job already did."""
    if version not in _versions(spark, root):
        commit_version(spark, root, version, operation)


def snapshot_write(df: DataFrame, root: str, operation: str, ts: str | datetime | None = None,
                   create: bool = False) -> int:
    """Save ``df`` as the next version of the table at ``root``; returns the version number.

    With ``create`` the table must not exist yet (version 0). The data goes to ``v=N``
    (replacing an unfinished earlier attempt), then one history row is appended.
    """
    spark = df.sparkSession
    versions = _versions(spark, root)
    if create and versions:
        raise TableExistsError(f"a versioned table already exists at {root}")
    if not create and not versions:
        raise VersionNotFoundError(f"no versioned table at {root}")
    version = stage_version(df, root)
    commit_version(spark, root, version, operation, ts)
    return version


def snapshot_as_of_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The table as of a committed version; unknown versions raise."""
    if version not in _versions(spark, root):
        raise VersionNotFoundError(f"version {version} does not exist at {root}")
    return spark.read.parquet(_data_path(root, version))


def snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version."""
    versions = _versions(spark, root)
    if not versions:
        raise VersionNotFoundError(f"no versioned table at {root}")
    return spark.read.parquet(_data_path(root, versions[-1]))


def snapshot_as_of_time(spark: SparkSession, root: str, ts: str | datetime) -> DataFrame:
    """The table as it stood at ``ts``: the latest version saved at or before it.

    A time before the first version raises; a time after the last reads the last.
    """
    when = as_utc(ts)
    eligible = _versions(spark, root, at=when)
    if not eligible:
        raise VersionNotFoundError(f"no version of {root} existed at {when.isoformat()}")
    return spark.read.parquet(_data_path(root, max(eligible)))


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """The table's committed changes, newest first."""
    hist = _read_history(spark, root)
    if hist is None:
        raise VersionNotFoundError(f"no versioned table at {root}")
    return hist.dropDuplicates(["version"]).orderBy(F.col("version").desc())
