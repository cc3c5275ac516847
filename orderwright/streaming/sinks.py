"""Idempotent micro-batch sinks.

Each micro-batch is written to ``<folder>/batch_id=<N>`` with overwrite, so a batch
that is replayed after a failure (Structured Streaming re-runs the last uncommitted
batch with the same id) replaces its own output instead of adding to it. Readers see
all batches through partition discovery, with ``batch_id`` as a column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BatchFunction = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def batch_writer(folder: str, transform: Callable[[DataFrame], DataFrame]) -> BatchFunction:
    """A ``foreachBatch`` function writing ``transform(batch)`` idempotently to ``folder``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), folder, batch_id)
    return run


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All committed micro-batch outputs under ``folder`` (with ``batch_id``), or None."""
    try:
        df = spark.read.parquet(folder)
        df.inputFiles()
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
