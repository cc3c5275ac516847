"""Keyed pseudonyms: equal values get equal tokens that nobody can compute without the secret key."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession, functions as F

_BLOCK = 64  # bytes that SHA-256 takes in at a time


class Pseudonyms:
    """HMAC-SHA-256 of column values as Spark expressions.

    The key enters plans as scalar subqueries, which print without their values, so neither ``explain()`` nor event
    logs show it.
    """

    def __init__(self, spark: SparkSession, key: bytes) -> None:
        if not key:
            raise ValueError("the secret key is empty")
        key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
        pads = [bytes(b ^ pad for b in key) for pad in (0x36, 0x5C)]
        row = spark.createDataFrame([tuple(map(bytearray, pads))], "inner binary, outer binary")
        self._inner, self._outer = row.select("inner").scalar(), row.select("outer").scalar()

    def token(self, value: Column, kind: str) -> Column:
        """64 hex digits for a value, null for null; equal values of different kinds get different tokens."""
        text = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
        digest = F.unhex(F.sha2(F.concat(self._inner, text), 256))
        return F.sha2(F.concat(self._outer, digest), 256)
