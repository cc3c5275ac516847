"""Table changes as pure DataFrame operators: update, delete and merge.

A merge is one full outer join of target and source on the key:

* matched rows (both sides) take the ``when_matched`` action;
* source-only rows take ``when_not_matched`` (insert);
* target-only rows take ``when_not_matched_by_source`` (keep or delete).

Null keys never match. Rows with a null key are routed around the join (as
target-only or source-only rows) so they cannot pile up in the one reducer that
``hash(null)`` selects; a side whose schema rules out null keys skips that branch, and
for Parquet tables the branch's ``IS NULL`` filter is pushed into the scan, where row
groups without nulls are skipped. Source rows per key are counted by an aggregation and
joined back on the key; the merge join reuses that key partitioning. A target row matching
several source rows fails the job when the result is computed.

Merges that take whole source rows (update all, insert all) need no such join: their result
is the source itself, beside the target rows whose key the source lacks. The source is read
twice, so callers hand in a saved one where it is costly to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, functions as F

UPDATE_ALL = "update_all"
INSERT_ALL = "insert_all"
DELETE = "delete"
KEEP = "keep"

_T = "__t_"
_S = "__s_"


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Any]) -> DataFrame:
    """Set columns to new values on rows where ``cond`` holds; other rows are unchanged.

    An unknown (null) condition leaves the row unchanged.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({
        c: F.when(hit, v if isinstance(v, Column) else F.lit(v).cast(df.schema[c].dataType))
        .otherwise(F.col(c))
        for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; an unknown (null) condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def split_by_keys(df: DataFrame, key_rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key is in ``key_rows`` and the rest.

    Adaptive execution broadcasts the distinct keys when their measured size allows it.
    """
    distinct = key_rows.select(*keys).distinct()
    return df.join(distinct, list(keys), "left_semi"), df.join(distinct, list(keys), "left_anti")


def _value(v: Any, dtype) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast(dtype)


def _conflict(condition: Column, otherwise: Column) -> Column:
    """A filter that fails the job where the condition holds, whichever columns are read."""
    message = F.lit("merge conflict: a target row matched several source rows")
    return F.when(condition, F.raise_error(message).cast("boolean")).otherwise(otherwise)


def _replace_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], keep: bool,
                  null_keys: bool | None) -> DataFrame:
    """All source rows, and the target rows without a source row if they are to be kept."""
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    count = F.count(F.lit(1)).alias("__n")
    taken = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    if not keep:  # only the target's keys are read, to find conflicts
        # Only source rows that match are counted: the others can be many more than one task can hold.
        matched = source.where(known).select(*keys).join(target.where(known).select(*keys), keys, "left_semi")
        checked = matched.groupBy(*keys).agg(count).where(_conflict(F.col("__n") > 1, F.lit(False))).select(*keys)
        return taken.unionByName(checked, allowMissingColumns=True)
    per_key = source.where(known).groupBy(*keys).agg(count)
    others = (target.where(known).join(per_key, list(keys), "left")
              .where(_conflict(F.col("__n") > 1, F.col("__n").isNull())).select(*target.columns))
    if null_keys or (null_keys is None and any(target.schema[k].nullable for k in keys)):
        others = others.unionByName(target.where(~known))
    return others.unionByName(taken)


def merge(target: DataFrame, source: DataFrame, on: str | Sequence[str], *,
          when_matched: str | Mapping[str, Any] | None = UPDATE_ALL,
          when_not_matched: str | Mapping[str, Any] | None = INSERT_ALL,
          when_not_matched_by_source: str = KEEP,
          null_keys: bool | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on key column(s) ``on``; returns the new target.

    ``when_matched``: ``"update_all"`` (take every source value), a mapping of column
    to new value (other columns keep the target's), or ``None`` (leave matched rows).
    ``when_not_matched``: ``"insert_all"``, a mapping of column to value (others null),
    or ``None`` (insert nothing). ``when_not_matched_by_source``: ``"keep"`` or
    ``"delete"``. Assignment values may be literals or Columns over the output names.
    The source must hold all target columns for ``update_all`` / ``insert_all``.
    ``null_keys``: whether either side may hold null keys (default: as the schemas say);
    pass False when the inputs rule them out, which saves re-reading them for the
    null-key rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if when_matched == UPDATE_ALL and when_not_matched == INSERT_ALL:
        return _replace_rows(target, source, keys, when_not_matched_by_source == KEEP, null_keys)
    cols = target.columns
    schema = target.schema

    key_ok_t = F.lit(True)
    key_ok_s = F.lit(True)
    for k in keys:
        key_ok_t = key_ok_t & F.col(k).isNotNull()
        key_ok_s = key_ok_s & F.col(k).isNotNull()

    t = target.where(key_ok_t).select(*[F.col(c).alias(_T + c) for c in cols], F.lit(True).alias("__t"))
    src_cols = [c for c in source.columns]
    # Rows per source key: an aggregation combined per task, joined back on the key, so a
    # hot key is never one task's buffer; the join leaves the source partitioned by key.
    keyed = source.where(key_ok_s)
    per_key = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    s = (keyed.join(per_key, keys)
         .select(*[F.col(c).alias(_S + c) for c in src_cols], F.lit(True).alias("__s"),
                 "__n"))
    cond = None
    for k in keys:
        c = F.col(_T + k) == F.col(_S + k)
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full")

    in_t = F.col("__t").isNotNull()
    in_s = F.col("__s").isNotNull()
    matched = in_t & in_s
    rows = joined.where(_conflict(matched & (F.col("__n") > 1), F.lit(True)))
    if when_not_matched_by_source == DELETE:
        rows = rows.where(in_s)
    if when_not_matched is None:
        rows = rows.where(in_t)

    out: list[Column] = []
    for c in cols:
        dtype = schema[c].dataType
        tcol = F.col(_T + c)
        scol = F.col(_S + c) if c in src_cols else F.lit(None).cast(dtype)
        if when_matched == UPDATE_ALL:
            on_match = scol
        elif isinstance(when_matched, Mapping) and c in when_matched:
            on_match = _value(when_matched[c], dtype)
        else:
            on_match = tcol
        if when_not_matched == INSERT_ALL:
            on_insert = scol
        elif isinstance(when_not_matched, Mapping):
            on_insert = _value(when_not_matched[c], dtype) if c in when_not_matched \
                else F.lit(None).cast(dtype)
        else:
            on_insert = F.lit(None).cast(dtype)
        value = F.when(matched, on_match).when(in_t, tcol).otherwise(on_insert)
        out.append(value.cast(dtype).alias(c))
    merged = rows.select(*out)

    parts = [merged]
    # Null-key rows never match: target ones are target-only, source ones source-only.
    # A side whose key columns cannot be null (by its schema) needs no such branch.
    t_nullable = any(target.schema[k].nullable for k in keys) if null_keys is None else null_keys
    s_nullable = any(source.schema[k].nullable for k in keys) if null_keys is None else null_keys
    if when_not_matched_by_source == KEEP and t_nullable:
        parts.append(target.where(~key_ok_t))
    if not s_nullable:
        pass
    elif when_not_matched == INSERT_ALL:
        parts.append(source.where(~key_ok_s).select(
            *[F.col(c) if c in src_cols else F.lit(None).cast(schema[c].dataType).alias(c)
              for c in cols]))
    elif isinstance(when_not_matched, Mapping):
        parts.append(source.where(~key_ok_s).select(
            *[(_value(when_not_matched[c], schema[c].dataType) if c in when_not_matched
               else F.lit(None).cast(schema[c].dataType)).alias(c) for c in cols]))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def merge_sync(target: DataFrame, source: DataFrame, on: str | Sequence[str],
               null_keys: bool | None = None) -> DataFrame:
    """Update matched rows, insert new ones, delete target rows missing from the source."""
    return merge(target, source, on, when_matched=UPDATE_ALL, when_not_matched=INSERT_ALL,
                 when_not_matched_by_source=DELETE, null_keys=null_keys)


def merge_assign(target: DataFrame, source: DataFrame, on: str | Sequence[str],
                 update: Mapping[str, Any], insert: Mapping[str, Any],
                 null_keys: bool | None = None) -> DataFrame:
    """Assign ``update`` values on matched rows and insert rows holding only ``insert`` values."""
    return merge(target, source, on, when_matched=dict(update), when_not_matched=dict(insert),
                 when_not_matched_by_source=KEEP, null_keys=null_keys)


def upsert(target: DataFrame, source: DataFrame, on: str | Sequence[str],
           null_keys: bool | None = None) -> DataFrame:
    """Type 1 change: overwrite matched rows, insert new ones, keep all others."""
    return merge(target, source, on, when_matched=UPDATE_ALL, when_not_matched=INSERT_ALL,
                 when_not_matched_by_source=KEEP, null_keys=null_keys)


def diff_rows(old: DataFrame, new: DataFrame, on: str) -> DataFrame:
    """Keys whose row differs between two versions of a table.

    ``change`` is 'deleted' (only in ``old``), 'inserted' (only in ``new``) or 'updated'
    (in both, some column different with null equal to null). One full outer join on
    the key; unchanged keys give no row.
    """
    cols = [c for c in old.columns if c != on]
    o = old.select(F.col(on).alias("__k"), F.struct(*cols).alias("__old"),
                   F.lit(True).alias("__in_old"))
    n = new.select(F.col(on).alias("__k2"), F.struct(*cols).alias("__new"),
                   F.lit(True).alias("__in_new"))
    j = o.join(n, F.col("__k") == F.col("__k2"), "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}"))
    change = (F.when(F.col("__in_new").isNull(), F.lit("deleted"))
              .when(F.col("__in_old").isNull(), F.lit("inserted"))
              .when(~same, F.lit("updated")))
    return (j.select(F.coalesce("__k", "__k2").alias(on), change.alias("change"))
            .where(F.col("change").isNotNull()))
