"""Summary statistics (count, mean, stddev, min, quartiles, max) in one aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

STATISTICS = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]


def profile(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row per statistic, one double column per input column.

    Quartiles are approximate (rank error about ``1 / accuracy`` of the count); count,
    min and max are exact; stddev is the sample deviation. All statistics of all
    columns come from a single global aggregation, then are unpivoted.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.col(c)).cast("double").alias(f"count_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"stddev_{i}"),
            F.min(F.col(c)).cast("double").alias(f"min_{i}"),
            F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}"),
            F.max(F.col(c)).cast("double").alias(f"max_{i}"),
        ]
    wide = df.agg(*aggs)

    def stat(name: str, i: int):
        if name in ("25%", "50%", "75%"):
            return F.col(f"q_{i}")[["25%", "50%", "75%"].index(name)].cast("double")
        return F.col(f"{name}_{i}")

    rows = [F.struct(F.lit(s).alias("summary"),
                     *[stat(s, i).alias(c) for i, c in enumerate(cols)])
            for s in STATISTICS]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
