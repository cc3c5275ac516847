"""Amount and text expressions used by the order derivations."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_payment(price: Column | str, fee: Column | str,
                  discount: Column | str | None = None) -> Column:
    """Price plus shipping fee; with ``discount`` (zero or negative) also added, a net total."""
    total = _col(price) + _col(fee)
    return total if discount is None else total + _col(discount)
