"""Sorts, top-k and random draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def top_k(df: DataFrame, by: str, n: int, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """The ``n`` rows with the largest ``by``, ties broken by ``tiebreak``.

    Sort plus limit plans as a per-task top-k (TakeOrderedAndProject): each task keeps
    ``n`` rows, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(F.col(by).desc_nulls_last(), *tiebreak).limit(n)


def random_rows(df: DataFrame, n: int = 2, seed: int | None = None,
                key: str | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn with equal chance (fewer only if ``df`` has fewer).

    With ``key`` the draw orders rows by a hash of the key salted with ``seed``, so the
    same rows return on every run whatever the partitioning; without it, by ``rand``.
    Either way it is a per-task top-n, not a full sort.
    """
    if key is not None:
        salt = F.lit(str(0 if seed is None else seed))
        order = F.xxhash64(salt, F.col(key))
        return df.orderBy(order, F.col(key)).limit(n)
    return df.orderBy(F.rand(seed)).limit(n)
