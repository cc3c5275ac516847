"""Runs of a job with many outputs that become visible together, and can go on after a stop.

Layout under ``root``::

    root/<run>/<step>-<random>/   what one step wrote
    root/_steps/                  one small file per finished step: run, step, output
    root/_published/              one small file per published run: run, timestamp

A step is listed once it has finished. A run that starts again under the same name takes the outputs of
its finished steps as they are and makes the others anew, in folders of their own. Readers follow the latest
published run, so they see all of its outputs or none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

_STEPS = "run string, step string, output string"
_PUBLISHED = "run string, timestamp timestamp"


def _rows(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All rows of a small bookkeeping table; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _append(spark: SparkSession, path: str, row: tuple, schema: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


class Run:
    """One run of a job, named by what it processes (such as a date); one run at a time."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark, self.root, self.name = spark, root.rstrip("/"), name
        self.outputs = {r.step: r.output for r in _rows(spark, f"{self.root}/_steps", _STEPS) if r.run == name}

    def step(self, name: str, work: Callable[[], str]) -> str:
        """The output of a step: what ``work`` returns, or returned when the step first finished."""
        if name not in self.outputs:
            output = work()
            _append(self.spark, f"{self.root}/_steps", (self.name, name, output), _STEPS)
            self.outputs[name] = output
        return self.outputs[name]

    def save(self, name: str, write: Callable[[str], object]) -> str:
        """A step that writes a new folder; returns its path."""
        def work() -> str:
            path = f"{self.root}/{self.name}/{name}-{uuid.uuid4().hex}"
            write(path)
            return path
        return self.step(name, work)

    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A step that saves a table as Parquet; returns the saved table."""
        return self.spark.read.parquet(self.save(name, lambda path: make().write.parquet(path)))

    def publish(self) -> None:
        """Make all outputs of the run visible at once; publishing again changes nothing."""
        path = f"{self.root}/_published"
        if self.name not in {r.run for r in _rows(self.spark, path, _PUBLISHED)}:
            _append(self.spark, path, (self.name, datetime.now(timezone.utc)), _PUBLISHED)


def published_outputs(spark: SparkSession, root: str) -> dict[str, str]:
    """Outputs by step of the latest published run; empty before the first."""
    runs = _rows(spark, f"{root.rstrip('/')}/_published", _PUBLISHED)
    return Run(spark, root, max(runs, key=lambda r: (r.timestamp, r.run)).run).outputs if runs else {}
