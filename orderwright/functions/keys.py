"""Key expressions: stable surrogate keys and phone text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from orderwright.schemas import PHONE_WIDTH


def name_based_uuid(*cols: Column | str) -> Column:
    """A name-based UUID (MD5, version 3 layout) of the given columns' text.

    The same input always gives the same id, so a re-run, a reload and a merge all
    agree on the key - unlike a random UUID drawn per evaluation.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit("")) for c in cols]
    name = parts[0] if len(parts) == 1 else F.concat_ws("\u0001", *parts)
    h = F.md5(name)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-"),
        F.lit("3"), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def random_uuid() -> Column:
    """A random UUID per row, drawn on the JVM (new values on every evaluation)."""
    return F.expr("uuid()")


def pad_phone(c: Column | str, width: int = PHONE_WIDTH, truncate: bool = True) -> Column:
    """Phone number as text with its lost leading zeros restored.

    Integral input is cast to text and left-padded with '0' to ``width``; longer text is
    cut to its first ``width`` characters unless ``truncate`` is False. Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("long").cast("string")
    padded = F.lpad(text, width, "0")
    if truncate:
        return padded
    return F.when(F.length(text) > width, text).otherwise(padded)
