"""Saved tables that take in the committed micro-batches of a stream.

The table is versioned; each fold is a new version whose history entry names the last micro-batch it holds,
so the table and that record change together. Only keys that new micro-batches list are computed again, from
their first row and all of their batches, so an export may be spread over several folds. Large folds are dealt
to more tasks, so what one task reads does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from orderwright.operators.merge import split_by_keys
from orderwright.sources import snapshots as snap
from orderwright.streaming.sinks import read_batches

_OPERATION = "FOLD"
ROWS_A_TASK = 1 << 18

# Makes the new rows of some keys from their first rows and everything that the stream brought for them.
Rebuild = Callable[[DataFrame, DataFrame], DataFrame]


def with_changes(table: DataFrame, first: DataFrame, changes: DataFrame, key: str, rebuild: Rebuild) -> DataFrame:
    """``table`` with the rows of all keys in ``changes`` made anew."""
    mine, _ = split_by_keys(first, changes, [key])
    _, others = split_by_keys(table, changes, [key])
    return others.select(*table.columns).unionByName(rebuild(mine, changes).select(*table.columns))


def _dealt(changes: DataFrame, n_rows: int, key: str) -> DataFrame:
    """``changes`` by key in one task for each ROWS_A_TASK of n_rows, if those are more tasks than a shuffle has by default."""
    tasks = -(-n_rows // ROWS_A_TASK)
    usual = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return changes.repartition(tasks, key) if tasks > usual else changes


def fold_batches(first: DataFrame, batches: str, root: str, key: str, rebuild: Rebuild, whole: bool = False) -> DataFrame:
    """Fold the micro-batches saved below ``batches`` into the table at ``root``; returns its latest version.

    ``first`` is the table before the stream, saved as version 0 when ``root`` is new. Run it between runs of
    the stream. Without new batches nothing is written. With ``whole`` the latest batch of a key has all that its
    row is made of, so batches that were folded before are not read again.
    """
    spark = first.sparkSession
    try:
        history = snap.snapshot_history(spark, root)
    except snap.VersionNotFoundError:
        snap.snapshot_write(first, root, f"{_OPERATION} -1", create=True)
        history = snap.snapshot_history(spark, root)
    done = int(history.first().operation.removeprefix(_OPERATION))
    changes = read_batches(spark, batches)
    last = None if changes is None else changes.agg(F.max("batch_id")).first()[0]
    if last is not None and last > done:
        table = snap.snapshot_latest(spark, root)
        new = changes.where(F.col("batch_id").between(done + 1, last))
        changes = new if whole else changes.where(F.col("batch_id") <= last)
        n_rows = changes.count() + table.count()
        if not whole:
            changes, _ = split_by_keys(changes, new, [key])
        folded = with_changes(table, snap.snapshot_as_of_version(spark, root, 0), _dealt(changes, n_rows, key), key, rebuild)
        snap.snapshot_write(folded, root, f"{_OPERATION} {last}")
    return snap.snapshot_latest(spark, root)
