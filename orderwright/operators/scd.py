"""Slowly changing dimensions of types 1, 2 and 3.

Batches of changes are applied set-based: every batch a key appears in becomes one
element of that key's time-ordered sequence, and one window over the key (a single
shuffle of the changed keys' rows, however many batches) decides which elements open
new versions; rows of unchanged keys are never shuffled. Applying
the batches one after another gives the same result; applying them in one pass keeps
a backfill of hundreds of daily exports a single job instead of hundreds.

Type 2 validity intervals are ``[effective_ts, expiry_ts)``; the open end is
``9999-12-31 23:59:59.999``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderwright.operators.cleaning import constant_columns
from orderwright.operators.merge import split_by_keys
from orderwright.schemas import (
    EFFECTIVE_TS,
    EXPIRY_TS,
    IS_CURRENT,
    SCD2_INITIAL_EFFECTIVE,
    SCD2_OPEN_EXPIRY,
)

_TIME = "__scd_time"
_ORIGIN = "__scd_origin"  # 0: row already in the dimension, 1: change row


def open_expiry() -> Column:
    return F.lit(SCD2_OPEN_EXPIRY).cast("timestamp")


def same_values(cols: Sequence[str], other: dict[str, Column]) -> Column:
    """Every column equals its counterpart, null equal to null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(other[c])
    return cond


def scd2_init(df: DataFrame, effective_ts: str = SCD2_INITIAL_EFFECTIVE) -> DataFrame:
    """Initial load: every row current, valid from ``effective_ts`` to the open end."""
    return constant_columns(df, {
        IS_CURRENT: (1, "int"),
        EFFECTIVE_TS: (effective_ts, "timestamp"),
        EXPIRY_TS: (SCD2_OPEN_EXPIRY, "timestamp"),
    })


def scd2_apply(dim: DataFrame, changes: DataFrame, keys: str | Sequence[str],
               time_col: str, compare: Sequence[str] | None = None) -> DataFrame:
    """Apply time-stamped changes (one or many batches) to a type 2 dimension.

    ``changes`` holds the dimension's base columns plus ``time_col``, at most one row
    per key and time. Per key, in time order: a change equal to the version before it
    in every ``compare`` column (null equal to null) changes nothing; otherwise it
    closes that version at its time and opens a new current version. Keys missing from
    the changes stay as they are; closed history rows pass through untouched. A change
    earlier than the current version, or one at the same time with other values, fails
    the job; re-applying changes already applied leaves the dimension as it is.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    base = [c for c in dim.columns if c not in (IS_CURRENT, EFFECTIVE_TS, EXPIRY_TS)]
    compare = list(compare) if compare is not None else [c for c in base if c not in keys]

    closed = dim.where(F.col(IS_CURRENT) != 1)
    # Only current rows of changed keys take part in the per-key window; the others
    # (usually most of the dimension) pass through without a shuffle.
    current, untouched = split_by_keys(dim.where(F.col(IS_CURRENT) == 1), changes, keys)
    seq = (current.select(*base, F.col(EFFECTIVE_TS).alias(_TIME), F.lit(0).alias(_ORIGIN))
           .unionByName(changes.select(*base, F.col(time_col).cast("timestamp").alias(_TIME),
                                       F.lit(1).alias(_ORIGIN))))

    by_key = Window.partitionBy(*keys).orderBy(_TIME, _ORIGIN)
    prev = {c: F.lag(c).over(by_key) for c in compare}
    prev_time = F.lag(_TIME).over(by_key)
    prev_origin = F.lag(_ORIGIN).over(by_key)
    first = F.row_number().over(by_key) == 1
    change, existing = F.col(_ORIGIN) == 1, F.col(_ORIGIN) == 0
    same_as_prev = same_values(compare, prev)
    same_time = prev_time == F.col(_TIME)
    # Out of order: a change at the time of the version before it but with other values
    # (two versions would start at one instant), or a change earlier than the current
    # version. Re-applying a batch that was already applied changes nothing.
    out_of_order = ((change & same_time & ~same_as_prev) | (existing & (prev_origin == 1)))
    flagged = seq.withColumns({
        "__keep": first | ~same_as_prev,
        "__bad": F.coalesce(out_of_order, F.lit(False)),
    })
    kept = flagged.where(F.when(F.col("__bad"), F.raise_error(F.lit(
        "type 2 change is not later than the version it would close"))).otherwise(F.col("__keep")))
    nxt = F.lead(_TIME).over(Window.partitionBy(*keys).orderBy(_TIME, _ORIGIN))
    versions = kept.withColumn("__next", nxt).select(
        *base,
        F.when(F.col("__next").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(IS_CURRENT),
        F.col(_TIME).alias(EFFECTIVE_TS),
        F.coalesce(F.col("__next"), open_expiry()).alias(EXPIRY_TS),
    )
    return (closed.select(*dim.columns)
            .unionByName(untouched.select(*dim.columns))
            .unionByName(versions.select(*dim.columns)))


def scd2_current(dim: DataFrame) -> DataFrame:
    """The current rows of a type 2 dimension."""
    return dim.where(F.col(IS_CURRENT) == 1)


def scd2_history(dim: DataFrame) -> DataFrame:
    """Every version of every key, current and expired."""
    return dim


def scd2_as_of(dim: DataFrame, ts: str | Column) -> DataFrame:
    """Each key as it stood at ``ts``: rows with ``effective_ts <= ts < expiry_ts``."""
    at = ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp")
    return dim.where((F.col(EFFECTIVE_TS) <= at) & (at < F.col(EXPIRY_TS)))


def scd2_as_of_change(dim: DataFrame, ts: str | Column) -> DataFrame:
    """The whole dimension, history included, as it stood after the changes made up to ``ts``.

    Versions opened later are left out, and those closed later are current again. So one history table
    answers for every past state, and no copy of it is needed for each.
    """
    at = ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp")
    closed = F.col(EXPIRY_TS) <= at
    return dim.where(F.col(EFFECTIVE_TS) <= at).withColumns({
        IS_CURRENT: F.when(closed, F.col(IS_CURRENT)).otherwise(F.lit(1)).cast("int"),
        EXPIRY_TS: F.when(closed, F.col(EXPIRY_TS)).otherwise(open_expiry())})


def scd2_counts_by_day(dim: DataFrame, column: str, first: date, last: date) -> DataFrame:
    """How many keys had each value of ``column`` at the end of every day: ``day``, the column and ``n``.

    A version counts on a day if it was valid just before the midnight that ends it. Each version adds 1 on
    the day it starts and takes 1 off on the day it ends; running sums over those few days per value then
    hold until the next change. Values that no version has on a day have no row for it.
    """
    starts, ends = F.to_date(EFFECTIVE_TS), F.to_date(EXPIRY_TS)
    steps = F.array(F.struct(F.greatest(starts, F.lit(first)).alias("day"), F.lit(1).alias("n")),
                    F.struct(F.greatest(ends, F.lit(first)).alias("day"), F.lit(-1).alias("n")))
    changes = (dim.where(starts < ends).select(column, F.explode(steps).alias("step"))
               .where(F.col("step.day") <= F.lit(last))
               .groupBy(column, "step.day").agg(F.sum("step.n").alias("change")))
    by_day = Window.partitionBy(column).orderBy("day")  # at most one row per value and day
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    return (changes.withColumns({"n": F.sum("change").over(by_day), "until": until})
            .where(F.col("n") > 0)
            .select(F.explode(F.sequence("day", "until")).alias("day"), column, "n"))


def scd2_problems(dim: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Integrity problems of a type 2 dimension, one row per key and problem.

    ``no_current`` / ``many_current``: not exactly one current row; ``empty_interval``:
    expiry not after effective; ``overlap``: two non-empty intervals intersect (found by
    comparing each interval with the latest expiry among the intervals starting before
    it); ``open_expired``: a current row whose expiry is not the open end.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    nonempty = F.col(EXPIRY_TS) > F.col(EFFECTIVE_TS)
    order = Window.partitionBy(*keys).orderBy(EFFECTIVE_TS, EXPIRY_TS).rowsBetween(
        Window.unboundedPreceding, -1)
    latest_before = F.max(F.when(nonempty, F.col(EXPIRY_TS))).over(order)
    per_row = dim.select(*keys, IS_CURRENT, EFFECTIVE_TS, EXPIRY_TS).withColumns({
        "__empty": ~F.coalesce(nonempty, F.lit(False)),
        "__overlap": nonempty & (latest_before > F.col(EFFECTIVE_TS)),
        "__open_expired": (F.col(IS_CURRENT) == 1) & ~F.col(EXPIRY_TS).eqNullSafe(open_expiry()),
    })
    per_key = per_row.groupBy(*keys).agg(
        F.count_if(F.col(IS_CURRENT) == 1).alias("__current"),
        F.bool_or("__empty").alias("empty_interval"),
        F.bool_or(F.coalesce(F.col("__overlap"), F.lit(False))).alias("overlap"),
        F.bool_or("__open_expired").alias("open_expired"),
    )
    checks = F.array(
        F.when(F.col("__current") == 0, F.lit("no_current")),
        F.when(F.col("__current") > 1, F.lit("many_current")),
        F.when(F.col("empty_interval"), F.lit("empty_interval")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("open_expired"), F.lit("open_expired")),
    )
    return (per_key.select(*keys, F.explode(checks).alias("problem"))
            .where(F.col("problem").isNotNull()))


def scd3_apply(dim: DataFrame, changes: DataFrame, keys: str | Sequence[str],
               time_col: str, tracked: Sequence[str] = ("status",)) -> DataFrame:
    """Apply time-stamped changes to a type 3 dimension (current values plus ``previous_<col>``).

    Per key, in time order, every change overwrites all base columns; ``previous_<col>``
    takes the old value of a tracked column only when that column changes (null equal
    to null), otherwise it keeps its value. New keys start with ``previous_<col>`` null.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    prev_cols = {c: f"previous_{c}" for c in tracked}
    base = [c for c in dim.columns if c not in prev_cols.values()]
    # Only rows of changed keys are folded; the others pass through without a shuffle.
    touched, untouched = split_by_keys(dim, changes, keys)
    seq = (touched.select(*base, *prev_cols.values(), F.lit(None).cast("timestamp").alias(_TIME),
                      F.lit(0).alias(_ORIGIN))
           .unionByName(changes.select(*base, *[F.lit(None).cast(dim.schema[p].dataType).alias(p)
                                                  for p in prev_cols.values()],
                                       F.col(time_col).cast("timestamp").alias(_TIME),
                                       F.lit(1).alias(_ORIGIN))))
    by_key = Window.partitionBy(*keys).orderBy(_ORIGIN, _TIME)
    pos = F.row_number().over(by_key)
    steps = seq.withColumn("__pos", pos).withColumns({
        f"__was_{c}": F.lag(c).over(by_key) for c in tracked}).withColumns({
        f"__chg_{c}": (F.col("__pos") > 1) & ~F.col(c).eqNullSafe(F.col(f"__was_{c}"))
        for c in tracked})
    aggs = [F.max_by(F.struct(*base), F.col("__pos")).alias("__last"),
            F.max_by(F.struct(*prev_cols.values()), F.when(F.col(_ORIGIN) == 0, F.col("__pos")))
            .alias("__start")]
    for c, p in prev_cols.items():
        aggs.append(F.max_by(F.col(f"__was_{c}"), F.when(F.col(f"__chg_{c}"), F.col("__pos")))
                    .alias(f"__moved_{c}"))
        aggs.append(F.max(F.col(f"__chg_{c}").cast("int")).alias(f"__any_{c}"))
    folded = steps.groupBy(*keys).agg(*aggs)
    out = [F.col(f"__last.{c}").alias(c) for c in base]
    for c, p in prev_cols.items():
        out.append(F.when(F.col(f"__any_{c}") == 1, F.col(f"__moved_{c}"))
                   .otherwise(F.col(f"__start.{p}")).cast(dim.schema[p].dataType).alias(p))
    return folded.select(*out).select(*dim.columns).unionByName(untouched.select(*dim.columns))


def scd3_init(df: DataFrame, tracked: Sequence[str] = ("status",)) -> DataFrame:
    """Type 3 initial load: ``previous_<col>`` null for each tracked column."""
    return df.withColumns({f"previous_{c}": F.lit(None).cast(df.schema[c].dataType)
                           for c in tracked})
